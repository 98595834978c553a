SELECT feature, concept_id, concept_name, vocabulary_id, count(DISTINCT person_id) AS people
FROM $event_indicators
JOIN person USING (person_id)
LEFT JOIN $first_concepts USING (concept_id)
GROUP BY ALL
