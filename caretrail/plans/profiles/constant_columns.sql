SELECT table_name, column_name,
    count(DISTINCT [value]) FILTER (row_no IS NOT NULL) = 1 AS is_constant,
    is_constant AND count(value) = 0 AS all_null
FROM $clinical_columns
LEFT JOIN $clinical_cells USING (table_name, column_name)
GROUP BY table_name, column_name
