SELECT *,
    sum(row_count) OVER (ORDER BY window_id)::BIGINT AS cumulative_rows,
    round_even(row_count / nullif(deaths, 0), 0)::BIGINT AS imbalance,
    round_even(sum(row_count) OVER () / nullif(sum(deaths) OVER (), 0), 0)::BIGINT AS overall_imbalance
FROM (
    SELECT window_id, window_start, count(*) AS row_count, sum(label)::BIGINT AS deaths
    FROM $person_windows
    GROUP BY ALL
)
