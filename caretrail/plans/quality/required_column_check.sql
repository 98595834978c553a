SELECT table_name, column_name, count(row_no) AS checked_rows, count(row_no) - count(value) AS violations
FROM $clinical_columns
LEFT JOIN $clinical_cells USING (table_name, column_name)
WHERE (table_name, column_name) = ('visit_occurrence', 'visit_occurrence_id') OR column_name IN (
    'concept_id', 'concept_name', 'vocabulary_id', 'table_name', 'person_id', 'gender_concept_id',
    'death_date', 'observation_period_id', 'observation_period_start_date', 'period_type_concept_id',
    'visit_concept_id', 'visit_start_datetime', 'visit_type_concept_id'
)
GROUP BY ALL
