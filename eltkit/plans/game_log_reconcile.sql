-- Row counts per game-log layer and rows lost since the previous layer.
WITH counts AS (
  SELECT 0 AS pos, 'files' AS layer, (SELECT count(DISTINCT log_file_name) FROM game_logs) AS row_count, false AS loss
  UNION ALL SELECT 1, 'raw', (SELECT count(*) FROM game_logs), false
  UNION ALL SELECT 2, 'view', (SELECT count(*) FROM @include(game_logs_typed)), true
  UNION ALL SELECT 3, 'enhanced', (SELECT count(*) FROM @include(game_logs_enriched)), true
)
SELECT layer, row_count,
       CASE WHEN loss THEN lag(row_count) OVER (ORDER BY pos) - row_count END AS lost
FROM counts
