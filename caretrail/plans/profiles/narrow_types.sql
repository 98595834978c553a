WITH numbers AS (
    SELECT column_name, coalesce(value, 0) AS value FROM $training_numbers
    UNION ALL
    SELECT unnest(['person_id', 'window_id']), unnest([person_id, window_id]) FROM $person_windows
),
ranges AS (
    SELECT column_name, min(value) AS minimum, max(value) AS maximum,
        bool_and(value = trunc(value)) AS whole, bool_and(value = value::FLOAT::DOUBLE) AS fits_float
    FROM numbers
    GROUP BY column_name
)
SELECT column_name, minimum, maximum,
    CASE
        WHEN whole AND minimum = 0 AND maximum = 1 THEN 'boolean'
        WHEN whole AND -minimum <= 2 ** 7 AND maximum < 2 ** 7 THEN 'tinyint'
        WHEN whole AND -minimum <= 2 ** 15 AND maximum < 2 ** 15 THEN 'smallint'
        WHEN whole AND -minimum <= 2 ** 31 AND maximum < 2 ** 31 THEN 'int'
        WHEN whole AND -minimum <= 2 ** 63 AND maximum < 2 ** 63 THEN 'bigint'
        WHEN fits_float THEN 'float'
        ELSE 'double'
    END AS narrow_type
FROM ranges
