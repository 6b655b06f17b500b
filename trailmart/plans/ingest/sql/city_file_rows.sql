-- The lines of the city file as dictionary rows.
WITH split AS (
    SELECT [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM geo_city_lines
), parsed AS (
    SELECT fields,
           [CASE WHEN regexp_full_match(field, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
                 THEN TRY_CAST(replace(trim(field), ',', '.') AS DOUBLE) END FOR field IN fields] AS numbers
    FROM split
)
SELECT fields[2] AS city, numbers[3] AS lat, numbers[4] AS lng, fields[5] AS timezone FROM parsed
