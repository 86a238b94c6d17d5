-- Verdict for every incident data line with the first broken rule.
SELECT file_name, line_no, incident_number, reason IS NULL AS valid, reason
FROM @include(incident_rows)
