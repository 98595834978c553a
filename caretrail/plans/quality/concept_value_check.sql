SELECT column_name,
    count(concept_id) AS checked_rows,
    count(*) FILTER (broken) AS violations,
    min(concept_id) FILTER (broken) AS first_concept_id
FROM (
    SELECT column_name, concept_id,
        CASE column_name
            WHEN 'concept_name' THEN concept_name = ''
            WHEN 'concept_code' THEN concept_code = ''
            WHEN 'standard_concept' THEN standard_concept NOT IN ('C', 'S')
            ELSE invalid_reason NOT IN ('D', 'U')
        END AS broken
    FROM unnest(['concept_name', 'concept_code', 'standard_concept', 'invalid_reason']) AS rules (column_name)
    LEFT JOIN $first_concepts ON true
)
GROUP BY column_name
