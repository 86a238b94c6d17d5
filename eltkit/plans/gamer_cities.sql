-- Distinct gamer and city pairs of the enriched logs.
SELECT DISTINCT gamer_name, city FROM @include(game_logs_enriched)
