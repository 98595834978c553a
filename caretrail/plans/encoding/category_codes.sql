WITH people AS (
    SELECT person_id, person_id % 5 = 0 AS is_test,
        coalesce(ethnicity_concept_id, 0) AS ethnicity,
        coalesce(gender_concept_id, 0) AS gender,
        coalesce(race_concept_id, 0) AS race,
        coalesce(max(condition_status_concept_id), 0) AS status,
        coalesce(race_concept_name, 'Unknown') AS race_name
    FROM person
    LEFT JOIN $race_names USING (race_concept_id)
    LEFT JOIN condition_occurrence USING (person_id)
    GROUP BY ALL
),
fitted AS (
    SELECT coalesce(list_sort(list(DISTINCT COLUMNS(* EXCLUDE (person_id, is_test)))), [])
    FROM people
    WHERE NOT is_test
)
SELECT person_id, is_test,
    list_position(list_append((SELECT ethnicity FROM fitted), ethnicity), ethnicity) - 1 AS ethnicity_code,
    list_position(list_append((SELECT gender FROM fitted), gender), gender) - 1 AS gender_code,
    list_position(list_append((SELECT race FROM fitted), race), race) - 1 AS race_code,
    list_position(list_append((SELECT status FROM fitted), status), status) - 1 AS status_code,
    list_position(list_append((SELECT race_name FROM fitted), race_name), race_name) - 1 AS race_name_code
FROM people
