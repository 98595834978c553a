WITH cells AS (
    SELECT * FROM $delivered_cells
    WHERE table_name = 'drug_exposure' AND column_name IN (
        'drug_exposure_id', 'person_id', 'drug_concept_id', 'drug_exposure_start_date',
        'drug_type_concept_id', 'quantity', 'days_supply', 'visit_occurrence_id'
    )
    QUALIFY count(rule) OVER (PARTITION BY file_id, line_no) = 0
)
SELECT file_id, line_no,
    max(number) FILTER (column_name = 'drug_exposure_id')::BIGINT AS drug_exposure_id,
    max(number) FILTER (column_name = 'person_id')::BIGINT AS person_id,
    max(number) FILTER (column_name = 'drug_concept_id')::BIGINT AS drug_concept_id,
    max(text) FILTER (column_name = 'drug_exposure_start_date')::DATE AS drug_exposure_start_date,
    max(number) FILTER (column_name = 'drug_type_concept_id')::BIGINT AS drug_type_concept_id,
    (max(number) FILTER (column_name = 'quantity')::DECIMAL(28, 0) * 0.0000000001)::DECIMAL(28, 10)
        AS quantity,
    max(number) FILTER (column_name = 'days_supply')::INTEGER AS days_supply,
    max(number) FILTER (column_name = 'visit_occurrence_id')::BIGINT AS visit_occurrence_id
FROM cells
GROUP BY file_id, line_no
