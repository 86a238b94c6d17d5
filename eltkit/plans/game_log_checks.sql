-- Quality report: valid event times, old-feed rows and one gamer's events in a weekday and time-of-day slot.
WITH counts AS (
  SELECT
    (SELECT count(*) FROM game_logs
      WHERE regexp_full_match(json_extract_string(raw_log, '$.datetime_iso8601'),
                              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
        AND TRY_CAST(regexp_replace(json_extract_string(raw_log, '$.datetime_iso8601'),
                                    '^(.{10})[ T](.{8})(\.[0-9]{1,6})?[0-9]*$', '\1 \2\3') AS TIMESTAMP) IS NOT NULL) AS valid_time,
    (SELECT count(*) FROM game_logs) - (SELECT count(*) FROM @include(game_logs_typed)) AS old_feed,
    (SELECT count(*) FROM @include(game_logs_enriched)
      WHERE gamer_name = 'qorvanth_prime' AND dow_name = 'Sat' AND tod_name = 'Early evening') AS gamer_slot
)
SELECT 'valid_time' AS step, valid_time = 250 AS passed, valid_time AS actual, 250 AS expected,
       'rows with a valid event time, both feeds' AS description FROM counts
UNION ALL
SELECT 'old_feed', old_feed = 250, old_feed, 250,
       'raw rows not in the typed view (old feed and rows without an address)' FROM counts
UNION ALL
SELECT 'gamer_slot', gamer_slot = 2, gamer_slot, 2,
       'events of qorvanth_prime on Sat in the Early evening slot' FROM counts
