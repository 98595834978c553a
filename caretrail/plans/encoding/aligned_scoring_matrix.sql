WITH cells AS (
    SELECT person_id, window_id, column_name AS name, value, true AS fixed
    FROM $training_numbers
    WHERE column_name <> 'death_in_next_window'
    UNION
    SELECT person_id, window_id, feature, 1, false
    FROM $person_windows
    JOIN $event_indicators USING (person_id)
    WHERE allowed AND day - window_start BETWEEN 0 AND 179
),
layout AS (SELECT list_sort(list(DISTINCT name)) AS names FROM cells WHERE fixed OR person_id % 5 <> 0),
latest AS (
    SELECT person_id, list(name) AS present, list(value) AS numbers, (FROM layout) AS names
    FROM (FROM cells QUALIFY window_id = max(window_id) OVER (PARTITION BY person_id))
    GROUP BY person_id
)
SELECT person_id,
    [coalesce(numbers[list_position(present, name)], 0) FOR name IN names] AS features,
    (len(present) - len(list_intersect(present, names)))::INTEGER AS dropped_features
FROM latest
