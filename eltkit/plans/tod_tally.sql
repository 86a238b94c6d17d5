-- Enriched events per time of day.
SELECT tod_name AS time_of_day, count(*) AS tally FROM @include(game_logs_enriched) GROUP BY tod_name
