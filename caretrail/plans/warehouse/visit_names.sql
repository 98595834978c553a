-- The codes that have a visit name.
SELECT concept_id AS visit_concept_id, concept_name AS visit_concept_name
FROM $first_concepts
WHERE vocabulary_id = 'Visit'
