WITH candidates AS (
    SELECT *, 'stored' AS origin FROM $first_visits
    UNION ALL BY NAME
    SELECT *, 'delivered' AS origin FROM $load_visit_files WHERE accepted
)
SELECT visit_occurrence_id, person_id, visit_concept_id, visit_start_date, visit_end_date, origin,
    file_id, line_no, count(*) OVER (PARTITION BY visit_occurrence_id) - 1 AS ignored_offers
FROM candidates
QUALIFY row_number() OVER (PARTITION BY visit_occurrence_id ORDER BY file_id NULLS FIRST, line_no) = 1
