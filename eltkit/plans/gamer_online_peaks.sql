-- Gamers online in each hour and the most sessions open at one moment, by comparing every hour with every session.
WITH parsed AS (
  SELECT DISTINCT log_file_name, log_file_row_id,
    json_extract_string(raw_log, '$.user_login') AS gamer,
    json_extract_string(raw_log, '$.user_event') AS event,
    CASE
      WHEN regexp_full_match(json_extract_string(raw_log, '$.datetime_iso8601'),
                             '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
      THEN TRY_CAST(regexp_replace(json_extract_string(raw_log, '$.datetime_iso8601'),
                                   '^(.{10})[ T](.{8})(\.[0-9]{1,6})?[0-9]*$', '\1 \2\3') AS TIMESTAMP)
    END AS t
  FROM game_logs
), events AS (
  SELECT DISTINCT gamer, event, t FROM parsed WHERE gamer IS NOT NULL AND t IS NOT NULL AND event IN ('login', 'logout')
), ordered AS (
  SELECT gamer, event, t AS s, lead(t) OVER w AS e, lead(event) OVER w AS following
  FROM events WINDOW w AS (PARTITION BY gamer ORDER BY t, event DESC)
), sessions AS (
  SELECT gamer, s, e FROM ordered WHERE event = 'login' AND following = 'logout'
), hours AS (
  SELECT gamer, s, e, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM sessions
), moments AS (
  SELECT DISTINCT hour, greatest(s, hour) AS moment FROM hours
), open AS (
  SELECT m.hour, m.moment, count(*) AS n FROM moments m JOIN hours h ON m.hour = h.hour AND h.s <= m.moment AND m.moment < h.e
  GROUP BY ALL
)
SELECT hour, (SELECT count(DISTINCT gamer) FROM hours h WHERE h.hour = o.hour) AS gamers, max(n) AS peak FROM open o GROUP BY hour
