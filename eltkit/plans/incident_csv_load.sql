-- Typed rows of the incident files that hold no bad row.
WITH r AS @include(incident_rows)
SELECT incident_number, offense_code, offense_code_group, offense_description, district, shooting,
       occurred_on_date, year, month, day_of_week, hour, ucr_part, street
FROM r
WHERE file_name NOT IN (SELECT file_name FROM r WHERE reason IS NOT NULL)
