SELECT line_id, file_id, kind, load_date, line_no, line, reason FROM {{staged_lines}} WHERE reason IS NOT NULL
