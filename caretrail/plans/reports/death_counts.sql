WITH counts (report, bucket, deaths) AS (
    SELECT 'total', NULL::BIGINT, count(DISTINCT person_id) FROM death
    UNION ALL SELECT 'type', death_type_concept_id, count(DISTINCT person_id) FROM death GROUP BY 2
    UNION ALL SELECT 'year', year(death_datetime), count(DISTINCT person_id) FROM death GROUP BY 2
    UNION ALL SELECT 'month', month(death_datetime), count(DISTINCT person_id) FROM death GROUP BY 2
)
SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY deaths DESC, bucket NULLS LAST)::INTEGER AS position,
    bucket, deaths
FROM counts
