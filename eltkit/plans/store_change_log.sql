-- Every value of the store table that a version changed.
WITH versions AS (
  SELECT DISTINCT s_store_sk, changed_at, is_deleted,
         unnest(['s_store_id', 's_store_name', 's_manager', 's_city', 's_floor_space']) AS column_name,
         unnest([s_store_id, s_store_name, s_manager, s_city, CAST(s_floor_space AS VARCHAR)]) AS carried
  FROM store_history
), compared AS (
  SELECT *, CASE WHEN NOT is_deleted THEN carried END AS new_value,
         lag(CASE WHEN NOT is_deleted THEN carried END) OVER w AS old_value, lag(is_deleted) OVER w AS was_deleted
  FROM versions WINDOW w AS (PARTITION BY s_store_sk, column_name ORDER BY changed_at)
)
SELECT s_store_sk, changed_at,
       CASE WHEN is_deleted THEN 'delete' WHEN coalesce(was_deleted, true) THEN 'insert' ELSE 'update' END AS action,
       column_name, old_value, new_value
FROM compared WHERE old_value IS DISTINCT FROM new_value
