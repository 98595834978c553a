-- Two columns correspond exactly if they cut the rows into the same groups.
WITH groupings AS (
    SELECT table_name, column_name, ordinal_position,
        count(DISTINCT first_row) AS distinct_values, list(first_row ORDER BY row_no) AS row_groups
    FROM (
        SELECT *, min(row_no) OVER (PARTITION BY table_name, column_name, value) AS first_row
        FROM $clinical_columns
        LEFT JOIN $clinical_cells USING (table_name, column_name)
        WHERE table_name IN ('person', 'visit_occurrence', 'condition_occurrence')
    )
    GROUP BY ALL
)
SELECT table_name, column_name, distinct_values,
    nullif(first(column_name) OVER alike, column_name) AS same_as
FROM groupings
WINDOW alike AS (PARTITION BY table_name, row_groups ORDER BY ordinal_position)
