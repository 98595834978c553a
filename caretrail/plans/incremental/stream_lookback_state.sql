SELECT person_id, anchor_date,
    count(*) AS visit_rows,
    count(DISTINCT visit_occurrence_id) AS number_of_visits,
    coalesce(sum(visit_end_date - visit_start_date), 0)::BIGINT AS visit_duration
FROM (SELECT *, max(visit_start_date) OVER (PARTITION BY person_id) AS anchor_date FROM visit_occurrence)
WHERE anchor_date - visit_start_date < 180
GROUP BY ALL
