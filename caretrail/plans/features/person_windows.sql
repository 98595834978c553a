-- The 180-day windows in which a known person has a visit.
WITH visits AS (
    SELECT *, min(visit_start_date) OVER () AS origin
    FROM $labelled_visits
    SEMI JOIN person USING (person_id)
    WHERE visit_start_date IS NOT NULL
)
SELECT person_id, ((visit_start_date - origin) // 180)::INTEGER AS window_id,
    min(origin) + 180 * window_id AS window_start, max(label) AS label
FROM visits
GROUP BY person_id, window_id
