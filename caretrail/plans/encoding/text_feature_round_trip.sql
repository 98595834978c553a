WITH code_sets AS (
    SELECT person_id, list_sort(list_distinct(list(condition_concept_id))) AS codes
    FROM person
    LEFT JOIN condition_occurrence USING (person_id)
    GROUP BY person_id
),
stays AS (
    SELECT person_id, coalesce(sum(visit_end_date - visit_start_date), 0)::BIGINT AS visit_duration
    FROM person
    LEFT JOIN visit_occurrence USING (person_id)
    GROUP BY person_id
)
SELECT person_id, coalesce(array_to_string(codes, ', '), '') AS codes_text,
    visit_duration || ' days' AS duration_text, codes, visit_duration
FROM code_sets
JOIN stays USING (person_id)
