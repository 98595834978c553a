WITH links AS (
    SELECT table_name, column_name,
        CASE
            WHEN column_name = 'person_id' THEN 'person'
            WHEN ends_with(column_name, 'visit_occurrence_id') THEN 'visit_occurrence'
            WHEN ends_with(column_name, '_concept_id') THEN 'concept'
        END AS parent_table
    FROM $clinical_columns
    WHERE table_name <> 'death' AND ordinal_position > 1 AND parent_table IS NOT NULL
        AND column_name NOT IN ('admitting_source_concept_id', 'obs_event_field_concept_id')
),
cells AS (
    SELECT 'person' AS table_name, column_name, value FROM (
        SELECT * FROM person WHERE person_id IS NOT NULL
    ) UNPIVOT (value FOR column_name IN (COLUMNS('_id')))
    UNION ALL
    SELECT 'observation_period' AS table_name, column_name, value FROM (
        SELECT DISTINCT ON (observation_period_id) * FROM observation_period
        WHERE observation_period_id IS NOT NULL ORDER BY observation_period_id, load_seq
    ) UNPIVOT (value FOR column_name IN (COLUMNS('_id')))
    UNION ALL
    SELECT 'visit_occurrence' AS table_name, column_name, value FROM (
        SELECT DISTINCT ON (visit_occurrence_id) * FROM visit_occurrence
        WHERE visit_occurrence_id IS NOT NULL ORDER BY visit_occurrence_id, load_seq
    ) UNPIVOT (value FOR column_name IN (COLUMNS('_id')))
    UNION ALL
    SELECT 'condition_occurrence' AS table_name, column_name, value FROM (
        SELECT DISTINCT ON (condition_occurrence_id) * FROM condition_occurrence
        WHERE condition_occurrence_id IS NOT NULL ORDER BY condition_occurrence_id, load_seq
    ) UNPIVOT (value FOR column_name IN (COLUMNS('_id')))
    UNION ALL
    SELECT 'procedure_occurrence' AS table_name, column_name, value FROM (
        SELECT DISTINCT ON (procedure_occurrence_id) * FROM procedure_occurrence
        WHERE procedure_occurrence_id IS NOT NULL ORDER BY procedure_occurrence_id, load_seq
    ) UNPIVOT (value FOR column_name IN (COLUMNS('_id')))
    UNION ALL
    SELECT 'drug_exposure' AS table_name, column_name, value FROM (
        SELECT DISTINCT ON (drug_exposure_id) * FROM drug_exposure
        WHERE drug_exposure_id IS NOT NULL ORDER BY drug_exposure_id, load_seq
    ) UNPIVOT (value FOR column_name IN (COLUMNS('_id')))
    UNION ALL
    SELECT 'measurement' AS table_name, column_name, value FROM (
        SELECT * FROM measurement WHERE measurement_id IS NOT NULL
    ) UNPIVOT (value FOR column_name IN (COLUMNS('_id')))
    UNION ALL
    SELECT 'observation' AS table_name, column_name, value FROM (
        SELECT DISTINCT ON (observation_id) * FROM observation
        WHERE observation_id IS NOT NULL ORDER BY observation_id, load_seq
    ) UNPIVOT (value FOR column_name IN (COLUMNS('_id')))
),
parents AS (SELECT DISTINCT table_name AS parent_table, key AS value, true AS found FROM $row_identities)
SELECT table_name, column_name, parent_table,
    count(value) AS checked_rows,
    count(value) FILTER (found IS NULL) AS violations,
    count(DISTINCT value) FILTER (found IS NULL) AS missing_values
FROM links
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN parents USING (parent_table, value)
GROUP BY ALL
