-- Data lines split into unquoted fields. A line with broken quoting has none.
SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
    lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
) ELSE [] END AS fields
FROM csv_lines
WHERE line_no <> 1 AND line <> ''
