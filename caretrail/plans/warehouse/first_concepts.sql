-- The first stored row of every concept id.
SELECT * FROM concept
QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY load_seq) = 1
