WITH cells AS (
    SELECT *, count(rule) OVER (PARTITION BY file_id, line_no) = 0 AS ok
    FROM $delivered_cells
    WHERE table_name = 'visit_occurrence'
)
SELECT file_id, line_no, ok AS accepted,
    max(number) FILTER (ok AND column_name = 'visit_occurrence_id')::BIGINT AS visit_occurrence_id,
    max(number) FILTER (ok AND column_name = 'person_id')::BIGINT AS person_id,
    max(number) FILTER (ok AND column_name = 'visit_concept_id')::BIGINT AS visit_concept_id,
    max(text) FILTER (ok AND column_name = 'visit_start_date')::DATE AS visit_start_date,
    max(text) FILTER (ok AND column_name = 'visit_start_datetime')::TIMESTAMP AS visit_start_datetime,
    max(text) FILTER (ok AND column_name = 'visit_end_date')::DATE AS visit_end_date,
    max(text) FILTER (ok AND column_name = 'visit_end_datetime')::TIMESTAMP AS visit_end_datetime,
    max(number) FILTER (ok AND column_name = 'visit_type_concept_id')::BIGINT AS visit_type_concept_id,
    max(number) FILTER (ok AND column_name = 'provider_id')::BIGINT AS provider_id,
    max(number) FILTER (ok AND column_name = 'care_site_id')::BIGINT AS care_site_id,
    max(text) FILTER (ok AND column_name = 'visit_source_value') AS visit_source_value,
    max(number) FILTER (ok AND column_name = 'visit_source_concept_id')::BIGINT AS visit_source_concept_id,
    max(number) FILTER (ok AND column_name = 'admitting_source_concept_id')::BIGINT
        AS admitting_source_concept_id,
    max(text) FILTER (ok AND column_name = 'admitting_source_value') AS admitting_source_value,
    max(text) FILTER (ok AND column_name = 'discharge_to_source_value') AS discharge_to_source_value,
    max(number) FILTER (ok AND column_name = 'discharge_to_concept_id')::BIGINT AS discharge_to_concept_id,
    max(number) FILTER (ok AND column_name = 'preceding_visit_occurrence_id')::BIGINT
        AS preceding_visit_occurrence_id
FROM cells
GROUP BY file_id, line_no, ok
