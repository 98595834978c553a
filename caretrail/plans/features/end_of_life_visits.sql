SELECT person_id, visit_occurrence_id, visit_start_date, death_date,
    (death_date - visit_start_date)::INTEGER AS days_to_death
FROM $labelled_visits
WHERE days_to_death <= 180
