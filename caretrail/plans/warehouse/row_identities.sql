-- Key, person and storage order of every row of the ten tables, and whether cleaning keeps the row.
WITH identities (table_name, key, person_id, load_seq) AS (
    SELECT 'concept', concept_id, NULL, load_seq FROM concept
    UNION ALL
    SELECT 'person', person_id, person_id, NULL FROM person
    UNION ALL
    SELECT 'death', person_id, person_id, NULL FROM death
    UNION ALL
    SELECT 'observation_period', observation_period_id, person_id, load_seq FROM observation_period
    UNION ALL
    SELECT 'visit_occurrence', visit_occurrence_id, person_id, load_seq FROM visit_occurrence
    UNION ALL
    SELECT 'condition_occurrence', condition_occurrence_id, person_id, load_seq FROM condition_occurrence
    UNION ALL
    SELECT 'procedure_occurrence', procedure_occurrence_id, person_id, load_seq FROM procedure_occurrence
    UNION ALL
    SELECT 'drug_exposure', drug_exposure_id, person_id, load_seq FROM drug_exposure
    UNION ALL
    SELECT 'measurement', measurement_id, person_id, load_seq FROM measurement
    UNION ALL
    SELECT 'observation', observation_id, person_id, load_seq FROM observation
)
SELECT *,
    key IS NOT NULL AND (
        table_name IN ('person', 'death', 'measurement')
        OR row_number() OVER (PARTITION BY table_name, key ORDER BY load_seq) = 1
    ) AS kept
FROM identities
