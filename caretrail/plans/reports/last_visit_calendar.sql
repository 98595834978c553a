SELECT visit_occurrence_id, person_id, visit_start_date, last_visit_date,
    (last_visit_date - visit_start_date)::INTEGER AS days_before_last,
    year(last_visit_date)::INTEGER AS last_year,
    month(last_visit_date)::INTEGER AS last_month,
    day(last_visit_date)::INTEGER AS last_day,
    (isodow(last_visit_date) - 1)::INTEGER AS last_weekday
FROM (SELECT *, max(visit_start_date) OVER (PARTITION BY person_id) AS last_visit_date FROM visit_occurrence)
