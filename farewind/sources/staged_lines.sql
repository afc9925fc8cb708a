-- Staged flight and fare lines with the reason, if any, why each cannot load. Empty fields are null.
SELECT *, CASE WHEN len(f) <> CASE kind WHEN 'flights' THEN 8 ELSE 5 END THEN 'field_count'
               WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_key'
               WHEN times[2] IS NULL OR (kind = 'flights' AND f[6] IS NOT NULL AND times[6] IS NULL) THEN 'bad_time'
               WHEN kind = 'fares' AND NOT regexp_full_match(f[3], '-?[0-9]{1,30}(\.[0-9]+)?')
                   THEN 'bad_price' END AS reason
FROM (
    SELECT * EXCLUDE (fields),
           list_transform(fields, lambda field: nullif(field, '')) AS f,
           list_transform(fields, lambda field:
               CASE WHEN strftime(try_cast(left(field, 19) AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = left(field, 19)
                   AND field >= '0001'
                    THEN try_cast(left(field, 19) AS TIMESTAMP) END) AS times
    FROM {{csv_fields}}
    WHERE kind IN ('flights', 'fares')
)
