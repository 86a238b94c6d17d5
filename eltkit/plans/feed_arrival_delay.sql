-- Delay from event to arrival in each feed: exact shares over all rows with a readable event time.
WITH text AS (
  SELECT 'card_feed' AS feed, regexp_replace(doc ->> '$.transaction.timestamp', 'Z$', '') AS t, epoch_us(landed_at) AS arrived
  FROM (SELECT DISTINCT ON (file_name, file_row) * FROM card_feed)
  UNION ALL
  SELECT 'game_logs', raw_log ->> '$.datetime_iso8601', epoch_us(load_ltz)
  FROM (SELECT DISTINCT ON (log_file_name, log_file_row_id) * FROM game_logs)
), e AS (
  SELECT feed, arrived, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
    THEN epoch_us(TRY_CAST(regexp_replace(t, '^(.{10})[ T](.{8})(\.[0-9]{1,6})?[0-9]*$', '\1 \2\3') AS TIMESTAMP)) END AS event FROM text
  UNION ALL
  SELECT 'sensor_readings', epoch_us(received_at), epoch_us(ts) FROM (SELECT DISTINCT ON (sensor_id, ts) * FROM sensor_readings)
  UNION ALL
  SELECT 'toll_messages', epoch_us(m.msg_ts), epoch_us(p.timestamp) FROM toll_messages m LEFT JOIN @include(toll_stream_parse) p USING (msg_offset)
), d AS (
  SELECT feed, CAST(floor((arrived - event) / 1000000) AS BIGINT) AS delay FROM e
)
SELECT feed, count(delay) AS timed, count(*) - count(delay) AS untimed, quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.99) AS p99,
       quantile_disc(delay, 0.999) AS p999, max(delay) AS longest
FROM d GROUP BY feed
