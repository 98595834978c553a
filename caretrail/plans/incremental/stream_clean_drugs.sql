SELECT drug_exposure_id, person_id, drug_concept_id, drug_exposure_start_date, quantity, days_supply,
    visit_occurrence_id, load_seq
FROM drug_exposure
WHERE drug_exposure_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY drug_exposure_id ORDER BY load_seq) = 1
