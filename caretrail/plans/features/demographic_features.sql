WITH ages AS (
    SELECT *, (prediction_date - make_date(year_of_birth, 1, 1)) / 365.25::DOUBLE AS age
    FROM $prediction_cohort
    JOIN person USING (person_id)
    WHERE year_of_birth BETWEEN 1 AND 9999
)
SELECT person_id, death, age,
    coalesce((age - min(age) OVER ()) / nullif(max(age) OVER () - min(age) OVER (), 0), 0) AS scaled_age,
    (gender_concept_id IS NOT DISTINCT FROM 8532)::INTEGER AS gender_8532,
    (race_concept_id IS NOT DISTINCT FROM 8516)::INTEGER AS race_8516,
    (race_concept_id IS NOT DISTINCT FROM 8515)::INTEGER AS race_8515,
    (race_concept_id IS NOT DISTINCT FROM 8527)::INTEGER AS race_8527,
    (race_concept_id IS NOT DISTINCT FROM 8557)::INTEGER AS race_8557,
    (race_concept_id IS NOT DISTINCT FROM 8657)::INTEGER AS race_8657
FROM ages
