WITH upload AS MATERIALIZED (
    SELECT fields
    FROM (
        SELECT * FROM {{csv_fields}}
        WHERE kind = 'locations'
        QUALIFY bool_and(
            len(fields) = 4
            AND regexp_full_match(fields[3], '-?[0-9]{1,30}(\.[0-9]+)?')
            AND regexp_full_match(fields[4], '-?[0-9]{1,30}(\.[0-9]+)?')
        ) OVER (PARTITION BY load_date, file_id)
    )
    QUALIFY rank() OVER (ORDER BY load_date DESC, file_id DESC) = 1
)
SELECT * FROM locations WHERE NOT EXISTS (FROM upload)
UNION ALL
SELECT fields[1], fields[2], fields[3]::DOUBLE, fields[4]::DOUBLE FROM upload
