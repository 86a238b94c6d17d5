-- Distinct raw rows loaded after the consumer position (end of March 2024, UTC).
SELECT
  (SELECT count(*) FROM (SELECT DISTINCT log_file_name, log_file_row_id FROM game_logs
                         WHERE load_ltz > TIMESTAMPTZ '2024-04-01 00:00:00+00')) AS pending_rows,
  (SELECT count(*) FROM (SELECT DISTINCT log_file_name, log_file_row_id FROM game_logs
                         WHERE load_ltz > TIMESTAMPTZ '2024-04-01 00:00:00+00')) > 0 AS has_data,
  (SELECT max(load_ltz) FROM game_logs) AS last_load
