SELECT table_name,
    count(kept) AS rows_in,
    count(kept) FILTER (key IS NULL) AS null_key_rows,
    count(key) FILTER (NOT kept) AS repeated_rows,
    count(*) FILTER (kept) AS rows_stored,
    count(DISTINCT key) AS distinct_keys,
    CASE WHEN table_name <> 'concept' THEN count(DISTINCT person_id) FILTER (kept) END AS people,
    CASE WHEN table_name NOT IN ('person', 'death')
        THEN coalesce(sum((load_seq % 9973 + 9973) % 9973) FILTER (kept), 0)::BIGINT END AS seq_checksum
FROM unnest([
    'concept', 'person', 'death', 'observation_period', 'visit_occurrence', 'condition_occurrence',
    'procedure_occurrence', 'drug_exposure', 'measurement', 'observation'
]) AS tables (table_name)
LEFT JOIN $row_identities USING (table_name)
GROUP BY table_name
