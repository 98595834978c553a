WITH limits AS (
    SELECT table_name, column_name,
        CASE
            WHEN column_name = 'concept_name' THEN 2000
            WHEN column_name = 'value_as_string' THEN 60
            WHEN column_name IN (
                'domain_id', 'vocabulary_id', 'table_name', 'concept_class_id', 'stop_reason'
            ) THEN 20
            WHEN column_name = 'measurement_time' THEN 10
            WHEN column_name IN ('standard_concept', 'invalid_reason') THEN 1
            ELSE 50
        END AS max_length
    FROM $clinical_columns
    WHERE data_type = 'VARCHAR' AND column_name <> 'sig'
)
SELECT table_name, column_name, max_length,
    count(value) AS filled_rows,
    count(*) FILTER (length(value) > max_length) AS violations,
    max(length(value))::INTEGER AS longest
FROM limits
LEFT JOIN $clinical_cells USING (table_name, column_name)
GROUP BY ALL
