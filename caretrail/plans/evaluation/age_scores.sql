-- Every dated visit of a person with a known birth, scored by age.
SELECT person_id, visit_start_date, visits.care_site_id, label,
    least(greatest(date_sub('second', birth_datetime, visit_start_datetime) / 4000000000, 0), 1) AS score
FROM $labelled_visits AS visits
JOIN person USING (person_id)
WHERE visit_start_date IS NOT NULL AND birth_datetime IS NOT NULL
