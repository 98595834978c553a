-- The first stored row of every visit id.
SELECT * FROM visit_occurrence
QUALIFY row_number() OVER (PARTITION BY visit_occurrence_id ORDER BY load_seq) = 1
