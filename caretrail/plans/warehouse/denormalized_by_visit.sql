WITH conditions AS (
    SELECT DISTINCT ON (condition_occurrence_id) * FROM condition_occurrence
    WHERE condition_occurrence_id IS NOT NULL ORDER BY condition_occurrence_id, load_seq
),
observations AS (
    SELECT DISTINCT ON (observation_id) * FROM observation
    WHERE observation_id IS NOT NULL ORDER BY observation_id, load_seq
),
periods AS (
    SELECT DISTINCT ON (observation_period_id) * FROM observation_period
    WHERE observation_period_id IS NOT NULL ORDER BY observation_period_id, load_seq
),
procedures AS (
    SELECT DISTINCT ON (procedure_occurrence_id) * FROM procedure_occurrence
    WHERE procedure_occurrence_id IS NOT NULL ORDER BY procedure_occurrence_id, load_seq
),
drugs AS (
    SELECT DISTINCT ON (drug_exposure_id) * FROM drug_exposure
    WHERE drug_exposure_id IS NOT NULL ORDER BY drug_exposure_id, load_seq
)
SELECT person_id, visit_occurrence_id, condition_occurrence_id, observation_id, observation_period_id,
    measurement_id, procedure_occurrence_id, drug_exposure_id, death_date, person.provider_id,
    conditions.stop_reason, observations.value_as_number, procedures.quantity
FROM person
LEFT JOIN $first_visits USING (person_id)
LEFT JOIN conditions USING (person_id, visit_occurrence_id)
LEFT JOIN observations USING (person_id, visit_occurrence_id)
LEFT JOIN periods USING (person_id)
LEFT JOIN (FROM measurement WHERE measurement_id IS NOT NULL) USING (person_id, visit_occurrence_id)
LEFT JOIN procedures USING (person_id, visit_occurrence_id)
LEFT JOIN (SELECT person_id, visit_occurrence_id, drug_exposure_id FROM drugs)
    USING (person_id, visit_occurrence_id)
LEFT JOIN death USING (person_id)
