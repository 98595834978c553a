SELECT DISTINCT person_id, visit_start_date, death_date, label
FROM $labelled_visits
WHERE visit_start_date IS NOT NULL
