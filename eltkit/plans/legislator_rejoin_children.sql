-- Contact details of every joined membership row, with their 0-based position in the array.
WITH h AS @include(legislator_history),
x AS (SELECT id, org_name, contact_details, generate_subscripts(contact_details, 1) AS i FROM h)
SELECT id AS person_id, org_name, CAST(i - 1 AS INTEGER) AS "index",
       contact_details[i].type AS type, contact_details[i].value AS value
FROM x
