-- Current stores with a null manager refilled from the latest earlier version that had one.
WITH cur AS @include(store_current),
prior AS (
  SELECT h.s_store_sk, h.s_manager,
         row_number() OVER (PARTITION BY h.s_store_sk ORDER BY h.changed_at DESC) AS rn
  FROM store_history h JOIN cur c ON h.s_store_sk = c.s_store_sk
  WHERE h.changed_at < c.changed_at AND h.s_manager IS NOT NULL
)
SELECT c.s_store_sk, c.s_store_id, c.s_store_name, coalesce(c.s_manager, p.s_manager) AS s_manager,
       c.s_city, c.s_floor_space, c.changed_at
FROM cur c LEFT JOIN prior p ON p.s_store_sk = c.s_store_sk AND p.rn = 1
