SELECT column_name,
    count(person_id) - count(value) AS null_rows,
    count(value) AS filled_rows,
    count(DISTINCT value) AS distinct_values,
    first(value ORDER BY frequency DESC, value) AS top_value,
    max(frequency) AS top_rows,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum
FROM (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency
    FROM unnest([
        'ethnicity_concept_id', 'race_concept_id', 'gender_concept_id', 'days_since_latest_visit',
        'number_of_visits', 'named_visit_count', 'visit_duration', 'old', 'inpatient_visit_count',
        'outpatient_visit_count', 'er_visit_count', 'death_in_next_window', 'days_since_latest_condition',
        'days_since_latest_procedure', 'days_since_latest_drug_exposure', 'days_since_latest_observation',
        'condition_status_concept_id', 'total_quantity_of_drugs'
    ]) AS profiled (column_name)
    LEFT JOIN $training_numbers USING (column_name)
)
GROUP BY column_name
