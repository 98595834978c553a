WITH visits AS (FROM $labelled_visits),
frames AS (
    SELECT person_id FROM person
),
events AS (
    SELECT *, domain || '_concept_' || code IN (
        SELECT feature FROM $listed_features WHERE file_name = 'allow_list.txt'
    ) AS allowed
    FROM $clinical_events
),
care AS (
    SELECT frames.person_id, ethnicity_concept_id, race_concept_id, gender_concept_id,
        coalesce(race_concept_name, 'Unknown') AS race_concept_name,
        count(DISTINCT visit_occurrence_id) AS number_of_visits,
        count(visit_concept_name) AS named_visit_count,
        coalesce(sum(visit_end_date - visit_start_date), 0)::BIGINT AS visit_duration,
        max(year(visit_start_date) - year_of_birth)::INTEGER AS old,
        count(*) FILTER (visit_concept_name = 'Inpatient Visit') AS inpatient_visit_count,
        count(*) FILTER (visit_concept_name = 'Outpatient Visit') AS outpatient_visit_count,
        count(*) FILTER (visit_concept_name = 'Emergency Room Visit') AS er_visit_count,
        coalesce(max(label), 0) AS death_in_next_window
    FROM frames
    JOIN person USING (person_id)
    LEFT JOIN $race_names USING (race_concept_id)
    LEFT JOIN visits ON visits.person_id = frames.person_id
    GROUP BY ALL
),
clinical AS (
    SELECT frames.person_id,
        max(status) AS condition_status_concept_id,
        sum(coalesce(quantity, 0)) FILTER (domain = 'drug')::DOUBLE AS total_quantity_of_drugs,
        list_sort(list_distinct(list(if(domain = 'condition' AND allowed, code, NULL))))
            AS condition_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'condition', type, NULL))))
            AS condition_type_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'procedure' AND allowed, code, NULL))))
            AS procedure_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'procedure', type, NULL))))
            AS procedure_type_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'drug' AND allowed, code, NULL))))
            AS drug_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'drug', type, NULL))))
            AS drug_type_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'observation' AND allowed, code, NULL))))
            AS observation_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'observation', type, NULL))))
            AS observation_type_concept_id_list
    FROM frames
    LEFT JOIN events ON events.person_id = frames.person_id
    GROUP BY ALL
)
SELECT * FROM care JOIN clinical USING (person_id)
