WITH lookbacks AS (
    SELECT *, unnest([30, 90, 180, 365]) AS lookback_days
    FROM (
        SELECT person_id, max(visit_start_date) AS anchor, arg_max(label, visit_start_date) AS label
        FROM $labelled_visits
        SEMI JOIN person USING (person_id)
        WHERE visit_start_date IS NOT NULL
        GROUP BY person_id
    )
)
SELECT person_id, lookback_days,
    count(DISTINCT code) FILTER (domain = 'visit') AS number_of_visits,
    count(*) FILTER (domain = 'condition') AS condition_rows,
    count(*) FILTER (domain = 'procedure') AS procedure_rows,
    count(*) FILTER (domain = 'drug') AS drug_rows,
    count(*) FILTER (domain = 'observation') AS observation_rows,
    count(DISTINCT domain || code) FILTER (domain <> 'visit') AS distinct_codes,
    label AS death_in_next_window
FROM lookbacks
JOIN $dated_records USING (person_id)
WHERE anchor - day BETWEEN 0 AND lookback_days - 1
GROUP BY ALL
