-- Every value of the ten tables as text, with the number of its row.
SELECT 'concept' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM concept)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'person' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM person)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'death' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM death)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'observation_period' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM observation_period)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'visit_occurrence' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM visit_occurrence)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'condition_occurrence' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM condition_occurrence)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'procedure_occurrence' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM procedure_occurrence)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'drug_exposure' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM drug_exposure)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'measurement' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM measurement)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'observation' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM observation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
