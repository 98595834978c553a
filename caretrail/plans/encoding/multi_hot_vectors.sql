WITH members AS (
    SELECT DISTINCT windows.person_id, window_id, feature
    FROM $person_windows AS windows
    LEFT JOIN $event_indicators AS events
        ON events.person_id = windows.person_id AND day - window_start BETWEEN 0 AND 179
),
vocabulary AS (
    SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS number
    FROM (SELECT DISTINCT feature FROM members WHERE feature IS NOT NULL)
)
SELECT person_id, window_id, (SELECT count(*) FROM vocabulary)::INTEGER AS vector_size,
    list_sort(list_distinct(list(number))) AS indices
FROM members
LEFT JOIN vocabulary USING (feature)
GROUP BY person_id, window_id
