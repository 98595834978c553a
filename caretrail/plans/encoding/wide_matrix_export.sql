SELECT feature AS column_name,
    row_number() OVER (ORDER BY feature)::INTEGER AS position,
    count(DISTINCT person_id) AS ones,
    (SELECT count(*) FROM person) - ones AS zeros
FROM $event_indicators
SEMI JOIN person USING (person_id)
WHERE allowed
GROUP BY feature
