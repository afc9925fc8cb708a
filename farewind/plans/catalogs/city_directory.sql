WITH cities AS (
    SELECT record ->> '$.iata_code' AS city_code, record ->> '$.city_name' AS city_name,
           record ->> '$.country_iso2' AS country_code
    FROM {{catalog_records}}
    WHERE endpoint = 'cities' AND city_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY page_offset, position) = 1
),
countries AS (
    SELECT record ->> '$.country_iso2' AS code, record ->> '$.country_name' AS name,
           record ->> '$.currency_name' AS money
    FROM {{catalog_records}}
    WHERE endpoint = 'countries'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY page_offset, position) = 1
)
SELECT cities.*, if(code IS NULL, '', name) AS country_name, if(code IS NULL, '', money) AS currency
FROM cities
LEFT JOIN countries ON code = country_code
