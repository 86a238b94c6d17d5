-- Current stores after setting every manager to null.
SELECT s_store_sk, s_store_id, s_store_name, CAST(NULL AS VARCHAR) AS s_manager, s_city, s_floor_space, changed_at
FROM @include(store_current)
