WITH lines AS (
    SELECT line_no,
        [if(field LIKE '"%"', field[2:-2], field) FOR field IN split(line, chr(9))] AS fields
    FROM side_file
    WHERE file_name = 'cause_report.tsv' AND line_no > 1
),
causes AS (
    SELECT line_no, fields[2] AS cause, fields[3] AS cause_code,
        CASE WHEN regexp_full_match(fields[4], '\d+') THEN try_cast(fields[4] AS BIGINT) END AS deaths,
        CASE WHEN regexp_full_match(fields[5], '\d+') THEN try_cast(fields[5] AS BIGINT) END AS population,
        CASE WHEN regexp_full_match(fields[6], '\d+(\.\d+)?') THEN fields[6]::DOUBLE END AS crude_rate
    FROM lines
    WHERE len(fields) = 6 AND fields[3] <> ''
)
SELECT row_number() OVER (ORDER BY deaths DESC NULLS LAST, line_no)::INTEGER AS position, * EXCLUDE line_no
FROM causes
