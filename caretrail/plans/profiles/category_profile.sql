SELECT table_name, column_name,
    count(row_no) - count(value) AS null_rows,
    count(value) AS filled_rows,
    count(DISTINCT value) AS distinct_values,
    first(value ORDER BY frequency DESC, value) AS top_value,
    max(frequency) AS top_rows
FROM (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM $clinical_columns
    LEFT JOIN $clinical_cells USING (table_name, column_name)
    WHERE data_type = 'VARCHAR' AND table_name NOT IN ('concept', 'measurement')
)
GROUP BY ALL
