-- Target after two insert-only rescans on unchanged input: every enriched row once, plus a second
-- copy of each row with a null key part.
WITH enriched AS @include(game_logs_enriched)
SELECT * FROM enriched
UNION ALL
SELECT * FROM enriched
WHERE gamer_name IS NULL OR game_event_utc IS NULL OR game_event_name IS NULL
