SELECT person_id, visit_start_date AS prediction_date, near_death::INTEGER AS death
FROM (SELECT *, coalesce(death_date - visit_start_date <= 180, false) AS near_death FROM $labelled_visits)
QUALIFY row_number() OVER (
    PARTITION BY person_id
    ORDER BY if(near_death, load_seq, NULL) NULLS LAST, visit_start_date DESC NULLS LAST
) = 1
