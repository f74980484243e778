SELECT
    userid,
    coalesce(quantile_cont(dwell, 0.25) FILTER (action_type = 5), 0) AS dwell_q25_5,
    coalesce(quantile_cont(dwell, 0.75) FILTER (action_type = 5), 0) AS dwell_q75_5,
    coalesce(quantile_cont(gap, 0.25) FILTER (action_type = 5), 0) AS gap_q25_5,
    coalesce(quantile_cont(gap, 0.75) FILTER (action_type = 5), 0) AS gap_q75_5,
    coalesce(quantile_cont(dwell, 0.25) FILTER (action_type = 6), 0) AS dwell_q25_6,
    coalesce(quantile_cont(dwell, 0.75) FILTER (action_type = 6), 0) AS dwell_q75_6,
    coalesce(quantile_cont(gap, 0.25) FILTER (action_type = 6), 0) AS gap_q25_6,
    coalesce(quantile_cont(gap, 0.75) FILTER (action_type = 6), 0) AS gap_q75_6,
    coalesce(quantile_cont(dwell, 0.25) FILTER (action_type = 7), 0) AS dwell_q25_7,
    coalesce(quantile_cont(dwell, 0.75) FILTER (action_type = 7), 0) AS dwell_q75_7,
    coalesce(quantile_cont(gap, 0.25) FILTER (action_type = 7), 0) AS gap_q25_7,
    coalesce(quantile_cont(gap, 0.75) FILTER (action_type = 7), 0) AS gap_q75_7
FROM order_future LEFT JOIN {{action_timeline}} USING (userid)
GROUP BY userid
