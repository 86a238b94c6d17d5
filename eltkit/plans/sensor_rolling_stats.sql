-- For every distinct reading: statistics over it and the 59 readings of its sensor before it.
WITH d AS (SELECT DISTINCT ON (sensor_id, ts) sensor_id, ts, value FROM sensor_readings)
SELECT sensor_id, ts, value, count(*) OVER w AS n, min(value) OVER w AS min_value,
       max(value) OVER w AS max_value, avg(value) OVER w AS mean_value
FROM d
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
