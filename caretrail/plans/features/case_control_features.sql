WITH visits AS (
    FROM (SELECT person_id, person_id IN (SELECT person_id FROM death) AS died FROM person)
    LEFT JOIN $labelled_visits USING (person_id)
    QUALIFY died OR 30000 >= row_number() OVER (
        PARTITION BY died ORDER BY md5(concat('42:', person_id, ':', load_seq))
    )
),
frames AS (
    SELECT person_id, death_date IS NOT NULL AS is_case, max(visit_start_date) AS anchor_date
    FROM visits WHERE visit_start_date IS NOT NULL GROUP BY ALL
),
events AS (FROM $clinical_events),
care AS (
    SELECT frames.person_id, frames.is_case, frames.anchor_date,
        ethnicity_concept_id, race_concept_id, gender_concept_id,
        coalesce(race_concept_name, 'Unknown') AS race_concept_name,
        count(DISTINCT visit_occurrence_id) AS number_of_visits,
        count(visit_concept_name) AS named_visit_count,
        coalesce(sum(visit_end_date - visit_start_date), 0)::BIGINT AS visit_duration,
        max(year(anchor_date) - year_of_birth)::INTEGER AS old,
        count(*) FILTER (visit_concept_name = 'Inpatient Visit') AS inpatient_visit_count,
        count(*) FILTER (visit_concept_name = 'Outpatient Visit') AS outpatient_visit_count,
        count(*) FILTER (visit_concept_name = 'Emergency Room Visit') AS er_visit_count,
        max(label) FILTER (visit_start_date = anchor_date) AS death_in_next_window
    FROM frames
    JOIN person USING (person_id)
    LEFT JOIN $race_names USING (race_concept_id)
    LEFT JOIN visits ON visits.person_id = frames.person_id
        AND anchor_date - visit_start_date BETWEEN 0 AND 179
    GROUP BY ALL
),
clinical AS (
    SELECT frames.person_id, frames.is_case, frames.anchor_date,
        min(anchor_date - day) FILTER (domain = 'condition')::INTEGER AS days_since_latest_condition,
        min(anchor_date - day) FILTER (domain = 'procedure')::INTEGER AS days_since_latest_procedure,
        min(anchor_date - day) FILTER (domain = 'drug')::INTEGER AS days_since_latest_drug_exposure,
        min(anchor_date - day) FILTER (domain = 'observation')::INTEGER AS days_since_latest_observation,
        max(status) AS condition_status_concept_id,
        sum(coalesce(quantity, 0)) FILTER (domain = 'drug')::DOUBLE AS total_quantity_of_drugs,
        list_sort(list_distinct(list(if(domain = 'condition', code, NULL))))
            AS condition_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'condition', type, NULL))))
            AS condition_type_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'procedure', code, NULL))))
            AS procedure_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'procedure', type, NULL))))
            AS procedure_type_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'drug', code, NULL))))
            AS drug_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'drug', type, NULL))))
            AS drug_type_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'observation', code, NULL))))
            AS observation_concept_id_list,
        list_sort(list_distinct(list(if(domain = 'observation', type, NULL))))
            AS observation_type_concept_id_list
    FROM frames
    LEFT JOIN events ON events.person_id = frames.person_id
        AND anchor_date - day BETWEEN 0 AND 179
    GROUP BY ALL
)
SELECT * FROM care JOIN clinical USING (person_id, is_case, anchor_date)
