WITH dated (table_name, person_id, day) AS (
    SELECT 'death', person_id, death_date FROM death
    UNION ALL SELECT 'observation_period', person_id, observation_period_start_date FROM observation_period
    UNION ALL SELECT 'visit_occurrence', person_id, visit_start_date FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence', person_id, condition_start_date FROM condition_occurrence
    UNION ALL SELECT 'procedure_occurrence', person_id, procedure_date FROM procedure_occurrence
    UNION ALL SELECT 'drug_exposure', person_id, drug_exposure_start_date FROM drug_exposure
    UNION ALL SELECT 'measurement', person_id, measurement_date FROM measurement
    UNION ALL SELECT 'observation', person_id, observation_date FROM observation
)
SELECT table_name,
    count(person_id) AS row_count,
    count(person_id) - count(day) AS undated_rows,
    count(DISTINCT person_id) AS people,
    count(DISTINCT day) AS distinct_dates,
    min(day) AS first_date,
    max(day) AS last_date,
    coalesce(max(person_rows), 0) AS largest_person_rows
FROM unnest([
    'death', 'observation_period', 'visit_occurrence', 'condition_occurrence', 'procedure_occurrence',
    'drug_exposure', 'measurement', 'observation'
]) AS tables (table_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, person_id) AS person_rows FROM dated)
    USING (table_name)
GROUP BY table_name
