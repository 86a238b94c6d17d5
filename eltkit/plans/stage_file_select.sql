-- Lines of the staged toll vehicle files: prefix 'toll/' and pattern 'vehicle-data'.
SELECT file_name, line_no, line FROM stage_lines
WHERE starts_with(file_name, 'toll/') AND regexp_matches(file_name, 'vehicle-data')
