SELECT person_id, year_of_birth, month_of_birth, day_of_birth, birth_datetime, ethnicity_concept_id,
    race_concept_id, gender_concept_id, race_concept_name,
    count(DISTINCT visit_occurrence_id) AS number_of_visits,
    count(*) FILTER (visit_concept_name = 'Inpatient Visit') AS inpatient_visit_count,
    count(*) FILTER (visit_concept_name = 'Outpatient Visit') AS outpatient_visit_count,
    count(*) FILTER (visit_concept_name = 'Emergency Room Visit') AS er_visit_count,
    coalesce(sum(visit_duration) FILTER (death_date - visit_start_date < 365), 0)::BIGINT
        AS stay_days_last_year,
    coalesce(sum(visit_duration) FILTER (death_date - visit_start_date < 365), 0) / 3.65::DOUBLE
        AS stay_percent_last_year,
    max(year(death_datetime) - year_of_birth)::INTEGER AS age_at_death
FROM $visit_spine
GROUP BY ALL
