WITH good_lines AS (
    SELECT file_id, line_no FROM $delivered_cells GROUP BY ALL HAVING count(rule) = 0
),
drugs AS (
    FROM drug_exposure
    UNION ALL BY NAME
    FROM $scan_drug_files SEMI JOIN good_lines USING (file_id, line_no)
)
SELECT person_id, floor((drug_exposure_start_date - DATE '2010-01-01') / 180)::INTEGER AS window_id,
    count(*) AS drug_rows,
    coalesce(sum(quantity), 0)::DOUBLE AS total_quantity_of_drugs,
    (DATE '2010-01-01' + 180 * (window_id + 1) - max(drug_exposure_start_date))::INTEGER
        AS days_since_latest_drug_exposure,
    CASE count(file_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM drugs
WHERE drug_exposure_start_date IS NOT NULL
GROUP BY person_id, window_id
