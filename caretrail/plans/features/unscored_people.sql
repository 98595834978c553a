SELECT person_id,
    if(person_id IN (SELECT person_id FROM visit_occurrence), 'undated_visits', 'no_visit') AS reason,
    count(domain) AS event_rows
FROM person
ANTI JOIN $person_windows USING (person_id)
LEFT JOIN $clinical_events USING (person_id)
GROUP BY person_id
