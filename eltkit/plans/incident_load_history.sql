-- Per incident file: lines parsed, bad rows, rows loaded and status.
SELECT file_name, count(*) AS rows_parsed,
       CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS rows_loaded,
       count(reason) AS errors,
       CASE WHEN count(reason) = 0 THEN 'LOADED' ELSE 'LOAD_FAILED' END AS status
FROM @include(incident_rows)
GROUP BY file_name
