-- Gap from each gamer's event to their next one in local time, bucketed, with the earlier event's
-- time of day.
WITH enriched AS @include(game_logs_enriched),
paired AS (
  SELECT tod_name, gamer_ltz_name,
         lead(gamer_ltz_name) OVER (PARTITION BY gamer_name ORDER BY gamer_ltz_name) AS next_ltz
  FROM enriched
)
SELECT
  CASE
    WHEN date_diff('minute', gamer_ltz_name, next_ltz) < 10 THEN '< 10 mins'
    WHEN date_diff('minute', gamer_ltz_name, next_ltz) < 20 THEN '10 to 19 mins'
    WHEN date_diff('minute', gamer_ltz_name, next_ltz) < 30 THEN '20 to 29 mins'
    WHEN date_diff('minute', gamer_ltz_name, next_ltz) < 40 THEN '30 to 39 mins'
    ELSE '> 40 mins'
  END AS session_length,
  tod_name
FROM paired
WHERE next_ltz IS NOT NULL
