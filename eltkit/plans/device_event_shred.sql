-- One typed row per element of each device document's events array.
WITH e AS (
  SELECT src, unnest(json_extract(src, '$.events[*]')) AS ev
  FROM device_docs WHERE json_valid(src) AND json_type(src, '$.events') = 'ARRAY'
)
SELECT json_extract_string(src, '$.device_type') AS device_type,
       json_extract_string(src, '$.version') AS version,
       CASE WHEN json_type(ev, '$.f') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.f') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS f,
       CAST(json_extract(ev, '$.rv') AS VARCHAR) AS rv,
       CASE WHEN json_type(ev, '$.t') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.t') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS t,
       CASE WHEN json_type(ev, '$.v.ACHZ') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.v.ACHZ') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS achz,
       CASE WHEN json_type(ev, '$.v.ACV') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.v.ACV') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS acv,
       CASE WHEN json_type(ev, '$.v.DCA') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.v.DCA') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS dca,
       CASE WHEN json_type(ev, '$.v.DCV') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.v.DCV') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS dcv,
       CASE WHEN json_type(ev, '$.v.ENJR') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.v.ENJR') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS enjr,
       CASE WHEN json_type(ev, '$.v.ERRS') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.v.ERRS') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS errs,
       CASE WHEN json_type(ev, '$.v.MXEC') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.v.MXEC') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS mxec,
       CASE WHEN json_type(ev, '$.v.TMPI') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.v.TMPI') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS tmpi,
       CASE WHEN json_type(ev, '$.vd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.vd') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS vd,
       CASE WHEN json_type(ev, '$.z') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(round(CAST(json_extract_string(ev, '$.z') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS z
FROM e
