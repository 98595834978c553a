SELECT row_number() OVER (ORDER BY count(visit_occurrence_id) DESC, person_id)::INTEGER AS position,
    person_id,
    count(visit_occurrence_id) AS number_of_visits,
    count(DISTINCT visit_occurrence_id) AS distinct_visits
FROM $visit_spine
GROUP BY person_id
QUALIFY position <= 20
