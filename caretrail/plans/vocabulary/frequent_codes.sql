WITH holdings (table_name, concept_id, person_id) AS (
    SELECT 'person', race_concept_id, person_id FROM person
    UNION ALL SELECT 'visit_occurrence', visit_concept_id, person_id FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence', condition_concept_id, person_id FROM condition_occurrence
    UNION ALL SELECT 'procedure_occurrence', procedure_concept_id, person_id FROM procedure_occurrence
    UNION ALL SELECT 'drug_exposure', drug_concept_id, person_id FROM drug_exposure
    UNION ALL SELECT 'observation', observation_concept_id, person_id FROM observation
    UNION ALL SELECT 'measurement', measurement_concept_id, person_id FROM measurement
)
SELECT holdings.table_name, concept_id, count(DISTINCT person_id) AS people, concept_name, vocabulary_id
FROM holdings
LEFT JOIN $first_concepts USING (concept_id)
WHERE concept_id IS NOT NULL
GROUP BY ALL
HAVING people > 100
