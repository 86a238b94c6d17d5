-- Typed game-log events placed by a plain BETWEEN join on the IPv4 number, with local time,
-- weekday and time of day.
WITH typed AS (
  SELECT
    json_extract_string(raw_log, '$.ip_address') AS ip_address,
    json_extract_string(raw_log, '$.user_event') AS user_event,
    json_extract_string(raw_log, '$.user_login') AS user_login,
    CASE
      WHEN regexp_full_match(json_extract_string(raw_log, '$.datetime_iso8601'),
                             '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
      THEN TRY_CAST(regexp_replace(json_extract_string(raw_log, '$.datetime_iso8601'),
                                   '^(.{10})[ T](.{8})(\.[0-9]{1,6})?[0-9]*$', '\1 \2\3') AS TIMESTAMP)
    END AS datetime_iso8601
  FROM game_logs
  WHERE json_type(raw_log, '$.ip_address') = 'VARCHAR'
),
addressed AS (
  SELECT *, string_split(ip_address, '.') AS parts
  FROM typed
  WHERE datetime_iso8601 IS NOT NULL
    AND regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
),
numbered AS (
  SELECT *,
    CAST(parts[1] AS BIGINT) * 16777216 + CAST(parts[2] AS BIGINT) * 65536
      + CAST(parts[3] AS BIGINT) * 256 + CAST(parts[4] AS BIGINT) AS ip_int
  FROM addressed
  WHERE CAST(parts[1] AS BIGINT) <= 255 AND CAST(parts[2] AS BIGINT) <= 255
    AND CAST(parts[3] AS BIGINT) <= 255 AND CAST(parts[4] AS BIGINT) <= 255
),
placed AS (
  SELECT n.ip_address, n.user_login AS gamer_name, n.user_event AS game_event_name,
         n.datetime_iso8601 AS game_event_utc, r.city, r.region, r.country, r.timezone,
         timezone(r.timezone, n.datetime_iso8601 AT TIME ZONE 'UTC') AS gamer_ltz_name
  FROM numbered n
  JOIN ip_ranges r ON n.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
  WHERE r.timezone IS NOT NULL
)
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country, timezone,
       gamer_ltz_name,
       strftime(gamer_ltz_name, '%a') AS dow_name,
       CASE
         WHEN hour(gamer_ltz_name) <= 2 THEN 'Late at night'
         WHEN hour(gamer_ltz_name) <= 5 THEN 'Toward morning'
         WHEN hour(gamer_ltz_name) <= 8 THEN 'Early morning'
         WHEN hour(gamer_ltz_name) <= 10 THEN 'Mid-morning'
         WHEN hour(gamer_ltz_name) <= 12 THEN 'Late morning'
         WHEN hour(gamer_ltz_name) <= 14 THEN 'Early afternoon'
         WHEN hour(gamer_ltz_name) <= 16 THEN 'Mid-afternoon'
         WHEN hour(gamer_ltz_name) <= 18 THEN 'Late afternoon'
         WHEN hour(gamer_ltz_name) <= 20 THEN 'Early evening'
         ELSE 'Late evening'
       END AS tod_name
FROM placed
