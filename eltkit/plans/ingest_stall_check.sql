-- Newest load per feed against the clock 2024-05-01 00:00 UTC.
WITH f AS (
  SELECT 'game_logs' AS feed, max(load_ltz) AS last_load FROM game_logs
  UNION ALL SELECT 'card_feed', max(landed_at) FROM card_feed
)
SELECT feed, last_load,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(last_load)) / 60000000.0) AS BIGINT) AS minutes_since,
       (epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(last_load)) > 600000000 AS stalled
FROM f
