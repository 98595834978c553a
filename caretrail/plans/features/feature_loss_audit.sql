WITH windows AS (FROM $person_windows)
SELECT
    CASE domain
        WHEN 'drug' THEN 'drug_exposure' WHEN 'observation' THEN domain ELSE domain || '_occurrence'
    END AS table_name,
    CASE
        WHEN records.person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
        WHEN day IS NULL THEN 'undated'
        WHEN day < (SELECT min(window_start) FROM windows) THEN 'before_origin'
        WHEN window_id IS NULL THEN 'no_visit_in_window'
        ELSE 'used'
    END AS fate,
    count(*) AS row_count,
    count(DISTINCT records.person_id) AS people
FROM $dated_records AS records
LEFT JOIN windows ON windows.person_id = records.person_id AND day - window_start BETWEEN 0 AND 179
GROUP BY 1, 2
