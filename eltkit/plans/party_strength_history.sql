-- Members of each party in each organization, counted anew for every day on which a membership starts or ends.
WITH dated AS (
  SELECT person_id, organization_id, on_behalf_of_id AS party_id, end_date,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS e
  FROM memberships
  WHERE person_id IN (SELECT id FROM persons) AND organization_id IN (SELECT id FROM organizations)
), held AS (
  SELECT * FROM dated WHERE s IS NOT NULL AND (end_date IS NULL OR e > s)
), days AS (
  SELECT organization_id, party_id, s AS day FROM held UNION SELECT organization_id, party_id, e FROM held WHERE e IS NOT NULL
), counted AS (
  SELECT d.organization_id, d.party_id, d.day, count(DISTINCT h.person_id) AS members
  FROM days d LEFT JOIN held h ON h.organization_id = d.organization_id AND h.party_id IS NOT DISTINCT FROM d.party_id
    AND h.s <= d.day AND (h.e IS NULL OR h.e > d.day)
  GROUP BY ALL
), compared AS (
  SELECT *, lag(members) OVER (PARTITION BY organization_id, party_id ORDER BY day) AS before FROM counted
), periods AS (
  SELECT *, lead(day) OVER (PARTITION BY organization_id, party_id ORDER BY day) AS valid_to
  FROM compared WHERE members IS DISTINCT FROM before
)
SELECT organization_id, party_id, o.name AS party_name, day AS valid_from, valid_to, members
FROM periods LEFT JOIN organizations o ON o.id = party_id WHERE members > 0
