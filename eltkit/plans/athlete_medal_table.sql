-- Medals per games and region, a team's medal once, with places.
WITH l AS (
  SELECT line_no, regexp_extract_all(regexp_replace(line, '\r$', ''), '(?:^|,)("[^"]*"|[^,]*)', 1) AS f
  FROM stage_lines WHERE file_name = 'reference/noc_regions.csv' AND line_no > 1
), r AS (
  SELECT DISTINCT ON (noc) noc, region
  FROM (SELECT line_no, trim(f[1], '"') AS noc, nullif(trim(f[2], '"'), '') AS region FROM l) ORDER BY noc, line_no
), m AS (
  SELECT DISTINCT games, event, noc, team, medal FROM athlete_events WHERE medal IN ('Gold', 'Silver', 'Bronze')
), t AS (
  SELECT games, region, count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (medal = 'Silver') AS silver,
         count(*) FILTER (medal = 'Bronze') AS bronze
  FROM m LEFT JOIN r USING (noc) GROUP BY ALL
)
SELECT games, region, rank() OVER (PARTITION BY games ORDER BY gold DESC, silver DESC, bronze DESC) AS place, gold, silver, bronze FROM t
