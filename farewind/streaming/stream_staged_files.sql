SELECT l.kind, l.load_date, l.file_id, count(s.line_id) - count(reason) AS accepted_lines,
       count(reason) AS rejected_lines,
       count(*) - count(s.line_id) AS skipped_lines
FROM csv_lines l
LEFT JOIN {{staged_lines}} s ON s.line_id = l.line_id
WHERE l.kind IN ('flights', 'fares')
GROUP BY ALL
