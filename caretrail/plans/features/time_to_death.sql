WITH gaps AS (
    SELECT person_id, death_date, domain,
        CASE WHEN day IS NOT NULL THEN least(coalesce(death_date - day, 1000), 1000)::INTEGER END AS days
    FROM person
    LEFT JOIN (SELECT person_id, min(death_date) AS death_date FROM death GROUP BY ALL) USING (person_id)
    LEFT JOIN $dated_records USING (person_id)
)
SELECT person_id, death_date,
    min(days) FILTER (domain = 'visit') AS visit_days,
    min(days) FILTER (domain = 'condition') AS condition_days,
    min(days) FILTER (domain = 'procedure') AS procedure_days,
    min(days) FILTER (domain = 'drug') AS drug_days,
    min(days) FILTER (domain = 'observation') AS observation_days
FROM gaps
GROUP BY ALL
