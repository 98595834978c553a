-- The columns of the ten tables, in their stored order.
SELECT table_name, column_name, ordinal_position, data_type
FROM information_schema.columns
WHERE table_name IN (
    'concept', 'person', 'death', 'observation_period', 'visit_occurrence', 'condition_occurrence',
    'procedure_occurrence', 'drug_exposure', 'measurement', 'observation'
)
