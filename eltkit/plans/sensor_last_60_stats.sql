-- Per sensor: statistics of its 60 newest distinct readings.
WITH d AS (SELECT DISTINCT ON (sensor_id, ts) sensor_id, ts, value FROM sensor_readings),
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC) AS rn FROM d)
SELECT sensor_id, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, max(ts) AS newest_ts
FROM r WHERE rn <= 60 GROUP BY sensor_id
