-- Toll messages that parse: valid UTF-8, four comma fields, a ctime time and integer ids.
WITH m AS (
  SELECT msg_offset, TRY(decode(value)) AS txt FROM toll_messages
),
p AS (
  SELECT msg_offset, string_split(txt, ',') AS f FROM m WHERE txt IS NOT NULL
),
t AS (
  SELECT msg_offset, f,
    CASE WHEN regexp_full_match(f[1], '[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ( [1-9]|[12][0-9]|3[01]) [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}')
      THEN TRY_CAST(printf('%s-%02d-%02d %s', substr(f[1], 21, 4),
             list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], substr(f[1], 5, 3)),
             CAST(trim(substr(f[1], 9, 2)) AS INTEGER), substr(f[1], 12, 8)) AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS vehicle_id,
    f[3] AS vehicle_type,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS SMALLINT) END AS toll_plaza_id
  FROM p WHERE len(f) = 4
)
SELECT msg_offset, ts AS timestamp, vehicle_id, vehicle_type, toll_plaza_id
FROM t WHERE ts IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_type IS NOT NULL AND toll_plaza_id IS NOT NULL
