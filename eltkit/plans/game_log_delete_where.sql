-- Raw game logs without the rows whose record mentions qorvanth_prime.
SELECT log_file_name, log_file_row_id, load_ltz, raw_log
FROM game_logs
WHERE NOT coalesce(raw_log LIKE '%qorvanth_prime%', false)
