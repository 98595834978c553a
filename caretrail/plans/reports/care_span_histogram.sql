WITH entries AS (SELECT span_days AS value FROM $care_spans),
ranged AS (SELECT *, min(value) OVER () AS lo, max(value) OVER () AS hi FROM entries),
buckets AS (
    SELECT (9 * (value - lo) // greatest(hi - lo, 1) + 1)::INTEGER AS bucket,
        min(value)::INTEGER AS low, max(value)::INTEGER AS high, count(*) AS freq
    FROM ranged
    GROUP BY 1
)
SELECT *, repeat('■', round_even(30 * freq / greatest(max(freq) OVER (), 1), 0)::INTEGER) AS bar
FROM buckets
