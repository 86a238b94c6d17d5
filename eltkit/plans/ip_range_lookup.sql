-- Each distinct valid address of the typed view with every range containing it.
WITH addrs AS (
  SELECT DISTINCT ip_address, string_split(ip_address, '.') AS parts
  FROM @include(game_logs_typed)
  WHERE regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
),
numbered AS (
  SELECT ip_address,
    CAST(parts[1] AS BIGINT) * 16777216 + CAST(parts[2] AS BIGINT) * 65536
      + CAST(parts[3] AS BIGINT) * 256 + CAST(parts[4] AS BIGINT) AS ip_int
  FROM addrs
  WHERE CAST(parts[1] AS BIGINT) <= 255 AND CAST(parts[2] AS BIGINT) <= 255
    AND CAST(parts[3] AS BIGINT) <= 255 AND CAST(parts[4] AS BIGINT) <= 255
)
SELECT n.ip_address, n.ip_int, r.start_ip_int, r.end_ip_int, r.city, r.region, r.country, r.timezone
FROM numbered n JOIN ip_ranges r ON n.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
