-- Time and ASCII-lower-cased visitor id of every web access-log data line.
SELECT file_name, line_no,
       coalesce(split_part(line, '#', 1), '') AS timestamp,
       translate(coalesce(split_part(line, '#', 4), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS visitorid
FROM stage_lines
WHERE starts_with(file_name, 'weblogs/') AND line_no > 1
