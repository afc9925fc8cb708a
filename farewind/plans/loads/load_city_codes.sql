WITH upload AS (
    SELECT fields
    FROM (
        SELECT * FROM {{csv_fields}}
        WHERE kind = 'city_codes'
        QUALIFY bool_and(len(fields) = 7) OVER (PARTITION BY load_date, file_id)
    )
    QUALIFY rank() OVER (ORDER BY load_date DESC, file_id DESC) = 1
)
SELECT * FROM city_codes WHERE NOT EXISTS (FROM upload)
UNION ALL
SELECT fields[1], fields[3], fields[4], fields[2], fields[6], fields[7] FROM upload
