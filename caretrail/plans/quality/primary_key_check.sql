WITH keys AS (
    SELECT table_name, key, count(kept) AS raw, count(*) FILTER (kept) AS cleaned
    FROM unnest([
        'concept', 'person', 'observation_period', 'visit_occurrence', 'condition_occurrence',
        'procedure_occurrence', 'drug_exposure', 'measurement', 'observation'
    ]) AS tables (table_name)
    LEFT JOIN $row_identities USING (table_name)
    GROUP BY ALL
)
SELECT table_name, stage,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (key IS NOT NULL), 0)::BIGINT AS surplus_rows,
    null_key_rows + repeated_keys + surplus_rows = 0 AS passed
FROM keys UNPIVOT (n FOR stage IN (raw, cleaned))
GROUP BY table_name, stage
