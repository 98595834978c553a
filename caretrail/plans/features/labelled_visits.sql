-- Every visit row with its name, the person's earliest death, and whether that follows within 180 days.
SELECT *, coalesce(death_date - visit_start_date BETWEEN 0 AND 179, false)::INTEGER AS label
FROM visit_occurrence
LEFT JOIN $visit_names USING (visit_concept_id)
LEFT JOIN (SELECT person_id, min(death_date) AS death_date FROM death GROUP BY person_id) USING (person_id)
