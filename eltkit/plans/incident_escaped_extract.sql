-- Backslash-escaped incident extract lines with typed columns; malformed lines give null columns.
WITH d AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(line || ',', '((?:\\.|[^,\\])*),', 1) AS t
  FROM stage_lines WHERE starts_with(file_name, 'incidents_extract/')
),
v AS (
  SELECT file_name, line_no, len(t) AS nf,
         list_sum(list_transform(t, lambda x: length(x) + 1)) = length(line) + 1 AS whole,
         list_transform(t, lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\(.)', '\1', 'g') END) AS s
  FROM d
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(s[7] AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(s[8], '[+-]?[0-9]+') THEN TRY_CAST(s[8] AS DECIMAL(38,0)) END AS y,
    CASE WHEN regexp_full_match(s[9], '[+-]?[0-9]+') THEN TRY_CAST(s[9] AS DECIMAL(38,0)) END AS m,
    CASE WHEN regexp_full_match(s[11], '[+-]?[0-9]+') THEN TRY_CAST(s[11] AS DECIMAL(38,0)) END AS h
  FROM v
),
ok AS (
  SELECT *, nf = 13 AND whole
    AND NOT (s[7] IS NOT NULL AND ts IS NULL) AND NOT (s[8] IS NOT NULL AND y IS NULL)
    AND NOT (s[9] IS NOT NULL AND m IS NULL) AND NOT (s[11] IS NOT NULL AND h IS NULL) AS good
  FROM typed
)
SELECT file_name, line_no,
  CASE WHEN good THEN s[1] END AS incident_number, CASE WHEN good THEN s[2] END AS offense_code,
  CASE WHEN good THEN s[3] END AS offense_code_group, CASE WHEN good THEN s[4] END AS offense_description,
  CASE WHEN good THEN s[5] END AS district, CASE WHEN good THEN s[6] END AS shooting,
  CASE WHEN good THEN ts END AS occurred_on_date, CASE WHEN good THEN y END AS year,
  CASE WHEN good THEN m END AS month, CASE WHEN good THEN s[10] END AS day_of_week,
  CASE WHEN good THEN h END AS hour, CASE WHEN good THEN s[12] END AS ucr_part,
  CASE WHEN good THEN s[13] END AS street
FROM ok
