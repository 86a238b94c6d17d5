-- Gamers connected by shared addresses, found by following links until no group changes.
WITH RECURSIVE parts AS (
  SELECT DISTINCT user_login AS gamer, list_transform(string_split(ip_address, '.'), lambda x: TRY_CAST(x AS BIGINT)) AS p
  FROM @include(game_logs_typed)
  WHERE user_login IS NOT NULL AND regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
), used AS (
  SELECT DISTINCT gamer, ((p[1] * 256 + p[2]) * 256 + p[3]) * 256 + p[4] AS ip FROM parts WHERE list_max(p) <= 255
), links AS (
  SELECT DISTINCT a.gamer AS a, b.gamer AS b FROM used a JOIN used b USING (ip)
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS gamer_name, min(b) AS group_name, count(*) AS group_size, (SELECT count(*) FROM used WHERE gamer = a) AS addresses
FROM reached GROUP BY a
