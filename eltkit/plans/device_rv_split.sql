-- Comma-separated pieces of every string rv reading, with their 0-based index.
WITH e AS (
  SELECT src, unnest(json_extract(src, '$.events[*]')) AS ev
  FROM device_docs WHERE json_valid(src) AND json_type(src, '$.events') = 'ARRAY'
),
s AS (
  SELECT json_extract_string(src, '$.device_type') AS device_type,
         CASE WHEN json_type(ev, '$.t') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.t') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS t,
         string_split(json_extract_string(ev, '$.rv'), ',') AS pieces
  FROM e WHERE json_type(ev, '$.rv') = 'VARCHAR'
)
SELECT device_type, t, CAST(i - 1 AS INTEGER) AS index, pieces[i] AS value
FROM s, range(1, len(pieces) + 1) AS r(i)
