-- Toll batch files zipped by line number.
WITH fam AS (
  SELECT regexp_extract(file_name, '^(toll/batch_[^/]*)/([^/]*)$', 1) AS batch,
         regexp_extract(file_name, '^(toll/batch_[^/]*)/([^/]*)$', 2) AS file, line_no, line
  FROM stage_lines WHERE regexp_matches(file_name, '^toll/batch_[^/]*/[^/]*$')
),
csv AS (SELECT batch, line_no, split_part(line, ',', 1) AS row_id, split_part(line, ',', 2) AS ts,
               split_part(line, ',', 3) AS vehicle_id, split_part(line, ',', 4) AS vehicle_type
        FROM fam WHERE file = 'vehicle-data.csv'),
tsv AS (SELECT batch, line_no, split_part(line, chr(9), 5) AS axles, split_part(line, chr(9), 6) AS plaza_id,
               split_part(line, chr(9), 7) AS plaza_code
        FROM fam WHERE file = 'tollplaza-data.tsv'),
aligned AS (SELECT batch, line_no, split_part(regexp_replace(line, ' +', ' ', 'g'), ' ', 11) AS payment_code,
                   split_part(regexp_replace(line, ' +', ' ', 'g'), ' ', 12) AS vehicle_code
            FROM fam WHERE file = 'payment-data.txt'),
keys AS (SELECT batch, line_no FROM csv UNION SELECT batch, line_no FROM tsv UNION SELECT batch, line_no FROM aligned)
SELECT k.batch, k.line_no, c.row_id, c.ts, c.vehicle_id, upper(c.vehicle_type) AS vehicle_type,
       t.axles, t.plaza_id, t.plaza_code, a.payment_code, a.vehicle_code
FROM keys k
LEFT JOIN csv c ON c.batch = k.batch AND c.line_no = k.line_no
LEFT JOIN tsv t ON t.batch = k.batch AND t.line_no = k.line_no
LEFT JOIN aligned a ON a.batch = k.batch AND a.line_no = k.line_no
