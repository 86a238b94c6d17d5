-- Reports and distinct incidents at four levels.
WITH i AS (SELECT CAST(date_trunc('month', occurred_on_date) AS DATE) AS month, district, offense_code_group, incident_number
           FROM @include(incident_csv_load))
SELECT 'offense' AS level, month, district, offense_code_group, count(*) AS reports, count(DISTINCT incident_number) AS incidents FROM i GROUP BY ALL
UNION ALL SELECT 'district', month, district, NULL, count(*), count(DISTINCT incident_number) FROM i GROUP BY ALL
UNION ALL SELECT 'month', month, NULL, NULL, count(*), count(DISTINCT incident_number) FROM i GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT incident_number) FROM i
