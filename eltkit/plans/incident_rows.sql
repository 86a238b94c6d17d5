-- Incident data lines split into trimmed, unquoted fields with the null markers applied.
WITH d AS (
  SELECT file_name, line_no,
         regexp_extract_all(line, '(?:^|,)(\s*"[^"]*"\s*|[^,]*)', 1) AS t
  FROM stage_lines
  WHERE regexp_matches(file_name, '^incidents/[^/]*\.csv$') AND line_no > 1
),
u AS (
  SELECT file_name, line_no, len(t) AS nf,
         list_transform(t, lambda x: CASE
           WHEN regexp_full_match(trim(x), '".*"') THEN trim(x)[2:length(trim(x)) - 1]
           ELSE trim(x) END) AS w
  FROM d
),
v AS (
  SELECT file_name, line_no, nf,
         list_transform(w, lambda x: CASE WHEN x = '' OR x = 'NULL' THEN NULL ELSE x END) AS s
  FROM u
),
typed AS (
  SELECT file_name, line_no, nf,
    s[1] AS incident_number, s[2] AS offense_code, s[3] AS offense_code_group, s[4] AS offense_description,
    s[5] AS district, s[6] AS shooting, s[7] AS t_date, s[8] AS t_year, s[9] AS t_month, s[10] AS day_of_week,
    s[11] AS t_hour, s[12] AS ucr_part, s[13] AS street,
    CASE WHEN regexp_full_match(s[7], '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})')
      THEN TRY_CAST(printf('%s-%02d-%02d %02d:%s:00',
              regexp_extract(s[7], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 3),
              CAST(regexp_extract(s[7], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER),
              CAST(regexp_extract(s[7], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INTEGER),
              CAST(regexp_extract(s[7], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INTEGER),
              regexp_extract(s[7], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 5)) AS TIMESTAMP)
    END AS occurred_on_date,
    CASE WHEN regexp_full_match(s[8], '[+-]?[0-9]+') THEN TRY_CAST(s[8] AS DECIMAL(38,0)) END AS year,
    CASE WHEN regexp_full_match(s[9], '[+-]?[0-9]+') THEN TRY_CAST(s[9] AS DECIMAL(38,0)) END AS month,
    CASE WHEN regexp_full_match(s[11], '[+-]?[0-9]+') THEN TRY_CAST(s[11] AS DECIMAL(38,0)) END AS hour
  FROM v
)
SELECT *,
  CASE
    WHEN nf <> 13 THEN 'columns'
    WHEN incident_number IS NULL OR offense_code IS NULL OR offense_code_group IS NULL OR t_date IS NULL
      OR t_year IS NULL OR t_month IS NULL OR day_of_week IS NULL OR t_hour IS NULL THEN 'required'
    WHEN coalesce(length(incident_number) > 15, false) OR coalesce(length(offense_code) > 10, false)
      OR coalesce(length(offense_code_group) > 255, false) OR coalesce(length(offense_description) > 255, false)
      OR coalesce(length(district) > 10, false) OR coalesce(length(shooting) > 2, false)
      OR coalesce(length(day_of_week) > 20, false) OR coalesce(length(ucr_part) > 10, false)
      OR coalesce(length(street) > 255, false) THEN 'length'
    WHEN (t_date IS NOT NULL AND occurred_on_date IS NULL) OR (t_year IS NOT NULL AND year IS NULL)
      OR (t_month IS NOT NULL AND month IS NULL) OR (t_hour IS NOT NULL AND hour IS NULL) THEN 'type'
  END AS reason
FROM typed
