-- Old-feed game logs: agent is a JSON string, ip_address absent or JSON null.
SELECT
  log_file_name,
  log_file_row_id,
  json_extract_string(raw_log, '$.agent') AS agent,
  json_extract_string(raw_log, '$.user_event') AS user_event,
  json_extract_string(raw_log, '$.user_login') AS user_login,
  CASE
    WHEN regexp_full_match(json_extract_string(raw_log, '$.datetime_iso8601'),
                           '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
    THEN TRY_CAST(regexp_replace(json_extract_string(raw_log, '$.datetime_iso8601'),
                                 '^(.{10})[ T](.{8})(\.[0-9]{1,6})?[0-9]*$', '\1 \2\3') AS TIMESTAMP)
  END AS datetime_iso8601
FROM game_logs
WHERE json_type(raw_log, '$.agent') = 'VARCHAR'
  AND coalesce(json_type(raw_log, '$.ip_address'), 'NULL') = 'NULL'
