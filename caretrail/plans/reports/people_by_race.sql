SELECT race_concept_name,
    count(DISTINCT person_id) AS people,
    count(DISTINCT person_id) FILTER (death_date IS NOT NULL) AS deceased_people
FROM $visit_spine
GROUP BY race_concept_name
