SELECT person_id, floor((day - DATE '2010-01-01') / 180)::INTEGER AS window_id, feature,
    count(*) AS event_rows, min(day) AS first_date, max(day) AS last_date
FROM $event_indicators
WHERE day IS NOT NULL AND allowed AND contains(feature, '_concept_')
GROUP BY ALL
