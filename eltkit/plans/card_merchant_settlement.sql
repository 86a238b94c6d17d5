-- Approved purchases less approved refunds of each merchant, UTC day and currency.
WITH d AS (
  SELECT DISTINCT ON (file_name, file_row) doc FROM card_feed WHERE regexp_matches(file_name, '(^|/)cc_trans_[^/]*$')
), t AS (
  SELECT CASE WHEN json_type(doc, '$.merchant.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN doc ->> '$.merchant.id' END AS merchant_id,
         CASE WHEN regexp_full_match(doc ->> '$.transaction.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z?')
              THEN TRY_CAST(substr(doc ->> '$.transaction.timestamp', 1, 10) AS DATE) END AS day,
         doc ->> '$.transaction.currency' AS currency, upper(doc ->> '$.transaction.type') AS kind,
         json_type(doc, '$.transaction.approved') = 'BOOLEAN' AND (doc ->> '$.transaction.approved') = 'true' AS approved,
         json_type(doc, '$.transaction.approved') = 'BOOLEAN' AND (doc ->> '$.transaction.approved') = 'false' AS refused,
         TRY_CAST(doc ->> '$.transaction.amount' AS DECIMAL(38, 2)) AS amount
  FROM d
), g AS (
  SELECT merchant_id, day, currency, count(*) FILTER (approved AND kind = 'PURCHASE') AS purchases,
         count(*) FILTER (approved AND kind = 'REFUND') AS refunds, count(*) FILTER (refused) AS declined,
         coalesce(sum(amount) FILTER (approved AND kind = 'PURCHASE'), 0) AS purchase_amount,
         coalesce(sum(amount) FILTER (approved AND kind = 'REFUND'), 0) AS refund_amount
  FROM t GROUP BY ALL
)
SELECT *, purchase_amount - refund_amount AS net_amount FROM g WHERE purchases + refunds + declined > 0
