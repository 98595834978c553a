SELECT person_id, floor((visit_start_date - DATE '2010-01-01') / 180)::INTEGER AS window_id,
    count(*) AS visit_rows,
    count(DISTINCT visit_occurrence_id) AS number_of_visits,
    count(*) FILTER (visit_concept_name = 'Inpatient Visit') AS inpatient_visit_count,
    count(*) FILTER (visit_concept_name = 'Outpatient Visit') AS outpatient_visit_count,
    count(*) FILTER (visit_concept_name = 'Emergency Room Visit') AS er_visit_count,
    coalesce(sum(visit_end_date - visit_start_date), 0)::BIGINT AS visit_duration,
    (DATE '2010-01-01' + 180 * (window_id + 1) - max(visit_start_date))::INTEGER AS days_since_latest_visit
FROM visit_occurrence
LEFT JOIN $visit_names USING (visit_concept_id)
WHERE visit_start_date IS NOT NULL
GROUP BY person_id, window_id
