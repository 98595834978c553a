-- The rows of the four event tables.
SELECT 'condition' AS domain, person_id, condition_start_date AS day, condition_concept_id AS code,
    condition_type_concept_id AS type, condition_status_concept_id AS status,
    NULL::DECIMAL(28, 10) AS quantity
FROM condition_occurrence
UNION ALL
SELECT 'procedure', person_id, procedure_date, procedure_concept_id, procedure_type_concept_id, NULL, NULL
FROM procedure_occurrence
UNION ALL
SELECT 'drug', person_id, drug_exposure_start_date, drug_concept_id, drug_type_concept_id, NULL, quantity
FROM drug_exposure
UNION ALL
SELECT 'observation', person_id, observation_date, observation_concept_id, observation_type_concept_id,
    NULL, NULL
FROM observation
