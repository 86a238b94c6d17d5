-- Store table at 2024-03-20 00:00 (changes at that instant included).
WITH v AS (SELECT DISTINCT * FROM store_history WHERE changed_at <= TIMESTAMP '2024-03-20 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY s_store_sk ORDER BY changed_at DESC) AS rn FROM v)
SELECT s_store_sk, s_store_id, s_store_name, s_manager, s_city, s_floor_space, changed_at
FROM r WHERE rn = 1 AND NOT is_deleted
