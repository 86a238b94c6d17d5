-- Current store table: every store's latest version unless it is a delete marker.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY s_store_sk ORDER BY changed_at DESC) AS rn
           FROM (SELECT DISTINCT * FROM store_history))
SELECT s_store_sk, s_store_id, s_store_name, s_manager, s_city, s_floor_space, changed_at
FROM r WHERE rn = 1 AND NOT is_deleted
