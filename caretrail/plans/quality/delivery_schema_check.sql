SELECT file_id, table_name, column_name, rule,
    count(DISTINCT line_no) AS violations, min(line_no) AS first_line_no
FROM (SELECT * REPLACE (if(rule = 'malformed', '*', column_name) AS column_name) FROM $delivered_cells)
WHERE rule IS NOT NULL
GROUP BY ALL
