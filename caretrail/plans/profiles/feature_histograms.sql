-- Values and bounds are doubled, so that the range of a constant column is whole too.
WITH doubled AS (
    SELECT column_name, bins, 2 * trunc(coalesce(value, 0))::HUGEINT AS value
    FROM $training_numbers
    JOIN (VALUES ('outpatient_visit_count', 50), ('old', 75), ('total_quantity_of_drugs', 100))
        AS wanted (column_name, bins) USING (column_name)
),
ranges AS (
    SELECT column_name, bins,
        min(value) - (min(value) = max(value))::INTEGER AS lo,
        max(value) + (min(value) = max(value))::INTEGER AS hi
    FROM doubled
    GROUP BY ALL
),
placed AS (
    SELECT column_name, value, least(bins * (value - lo) // (hi - lo) + 1, bins)::INTEGER AS bin
    FROM doubled
    JOIN ranges USING (column_name, bins)
)
SELECT column_name, bin,
    (lo + (bin - 1) * (hi - lo) / bins) / 2 AS low_edge,
    (lo + bin * (hi - lo) / bins) / 2 AS high_edge,
    count(value) AS row_count
FROM (SELECT *, unnest(generate_series(1, bins))::INTEGER AS bin FROM ranges)
LEFT JOIN placed USING (column_name, bin)
GROUP BY ALL
