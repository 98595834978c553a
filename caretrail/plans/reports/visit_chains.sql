-- Chains are grown outward from their first visits; whatever that never reaches is in or behind a loop.
WITH RECURSIVE visits AS (
    SELECT visit_occurrence_id, preceding_visit_occurrence_id AS link FROM $first_visits
),
chains AS (
    SELECT visit_occurrence_id, if(link IS NULL, 'complete', 'broken') AS status,
        visit_occurrence_id AS first_visit_id, 0::BIGINT AS depth
    FROM visits
    WHERE link IS NULL OR link NOT IN (SELECT visit_occurrence_id FROM visits)
    UNION ALL
    SELECT visits.visit_occurrence_id, status, first_visit_id, depth + 1
    FROM chains
    JOIN visits ON visits.link = chains.visit_occurrence_id
)
SELECT visit_occurrence_id, coalesce(status, 'loop') AS status, first_visit_id, depth
FROM visits
LEFT JOIN chains USING (visit_occurrence_id)
