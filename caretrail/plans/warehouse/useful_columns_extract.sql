WITH useful AS (
    SELECT DISTINCT entry[1] AS table_name, entry[2] AS column_name
    FROM (
        SELECT split(line, ',') AS entry FROM side_file WHERE file_name = 'column_catalog.csv' AND line_no > 1
    )
    WHERE len(entry) = 4 AND entry[4] = 'TRUE'
),
fill AS (
    SELECT table_name, column_name, count(row_no) AS table_rows, count(value) AS filled_rows
    FROM $clinical_columns
    LEFT JOIN $clinical_cells USING (table_name, column_name)
    WHERE table_name <> 'concept'
    GROUP BY ALL
)
SELECT table_name, column_name, table_rows IS NOT NULL AS found, table_rows, filled_rows
FROM useful
LEFT JOIN fill USING (table_name, column_name)
