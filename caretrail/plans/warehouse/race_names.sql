-- The codes that have a race name.
SELECT concept_id AS race_concept_id, concept_name AS race_concept_name
FROM $first_concepts
WHERE vocabulary_id = 'Race'
