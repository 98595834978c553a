SELECT
    row_number() OVER (ORDER BY number_of_visits DESC, visit_concept_name NULLS LAST)::INTEGER AS position, *
FROM (
    SELECT visit_concept_name,
        count(DISTINCT visit_occurrence_id) AS number_of_visits,
        count(DISTINCT visit_occurrence_id) FILTER (death_date IS NOT NULL) AS visits_of_deceased
    FROM $visit_spine
    GROUP BY visit_concept_name
)
