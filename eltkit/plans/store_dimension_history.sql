-- Periods in which a store's attributes stayed the same.
WITH versions AS (
  SELECT DISTINCT s_store_sk, changed_at, is_deleted,
         CASE WHEN NOT is_deleted THEN {'a': s_store_id, 'b': s_store_name, 'c': s_manager, 'd': s_city, 'e': s_floor_space} END AS state
  FROM store_history
), compared AS (
  SELECT *, lag(state) OVER (PARTITION BY s_store_sk ORDER BY changed_at) AS before FROM versions
), changes AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY s_store_sk ORDER BY changed_at) AS valid_to
  FROM compared WHERE state IS DISTINCT FROM before
)
SELECT s_store_sk, state.a AS s_store_id, state.b AS s_store_name, state.c AS s_manager, state.d AS s_city,
       state.e AS s_floor_space, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM changes WHERE NOT is_deleted
