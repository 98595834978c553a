SELECT condition_occurrence_id, person_id, condition_concept_id, condition_start_date,
    coalesce(condition_end_date, condition_start_date) AS condition_end_date,
    condition_type_concept_id, condition_status_concept_id, visit_occurrence_id, load_seq,
    count(*) OVER (PARTITION BY condition_occurrence_id) AS source_rows
FROM condition_occurrence
WHERE condition_occurrence_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY condition_occurrence_id ORDER BY load_seq) = 1
