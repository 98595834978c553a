WITH main AS (
    SELECT *, [nullif(field, '') FOR field IN split(line, chr(9))] AS fields
    FROM side_file
    WHERE file_name = 'vocabulary_main.tsv'
),
extra AS (
    SELECT *, [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END, '')
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),')
    ] AS fields
    FROM side_file
    WHERE file_name = 'vocabulary_extra.csv'
        AND regexp_full_match(line, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){2}')
),
entries (file_name, line_no, id, concept_name, domain_id, vocabulary_id) AS (
    SELECT file_name, line_no, fields[1], fields[2], fields[3], fields[4] FROM main WHERE len(fields) = 4
    UNION ALL SELECT file_name, line_no, fields[2], fields[3], NULL, fields[1] FROM extra
)
SELECT file_name, line_no, try_cast(id AS BIGINT) AS concept_id, concept_name, domain_id, vocabulary_id,
    row_number() OVER (PARTITION BY concept_id ORDER BY file_name DESC, line_no) = 1 AS preferred
FROM entries
WHERE line_no > 1 AND regexp_full_match(id, '\d+') AND concept_id IS NOT NULL
