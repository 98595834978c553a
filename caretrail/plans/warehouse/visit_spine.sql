SELECT person_id, year_of_birth, month_of_birth, day_of_birth, birth_datetime, ethnicity_concept_id,
    race_concept_id, gender_concept_id, race_concept_name,
    visit_occurrence_id, preceding_visit_occurrence_id, visit_start_date, visit_end_date,
    coalesce(visit_end_date, visit_start_date) AS filled_end_date,
    (visit_end_date - visit_start_date)::INTEGER AS visit_duration,
    visit_concept_id, visit_concept_name, visit_type_concept_id, discharge_to_concept_id,
    death_date, death_datetime, death_type_concept_id
FROM person
LEFT JOIN $first_visits USING (person_id)
LEFT JOIN death USING (person_id)
LEFT JOIN $race_names USING (race_concept_id)
LEFT JOIN $visit_names USING (visit_concept_id)
