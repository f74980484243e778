SELECT
    userid,
    coalesce(dwell_1, 0) AS action_long_1,
    coalesce(dwell_2, 0) AS action_long_2,
    coalesce(dwell_3, 0) AS action_long_3,
    coalesce(dwell_4, 0) AS action_long_4,
    coalesce(dwell_5, 0) AS action_long_5,
    coalesce(dwell_6, 0) AS action_long_6,
    coalesce(gap_1, 0) AS action_gap_1,
    coalesce(gap_2, 0) AS action_gap_2,
    coalesce(gap_3, 0) AS action_gap_3,
    coalesce(gap_4, 0) AS action_gap_4,
    coalesce(gap_5, 0) AS action_gap_5,
    coalesce(gap_6, 0) AS action_gap_6,
    dwell_6 / nullif(usual_6, 0) AS action_long_6_rt,
    coalesce(usual, 0) AS last_type_long
FROM order_future
LEFT JOIN (
    SELECT
        userid,
        coalesce(last(dwell ORDER BY seq_no) FILTER (action_type = 1), 100000) AS dwell_1,
        coalesce(last(dwell ORDER BY seq_no) FILTER (action_type = 2), 100000) AS dwell_2,
        coalesce(last(dwell ORDER BY seq_no) FILTER (action_type = 3), 100000) AS dwell_3,
        coalesce(last(dwell ORDER BY seq_no) FILTER (action_type = 4), 100000) AS dwell_4,
        coalesce(last(dwell ORDER BY seq_no) FILTER (action_type = 5), 100000) AS dwell_5,
        coalesce(last(dwell ORDER BY seq_no) FILTER (action_type = 6), 100000) AS dwell_6,
        coalesce(last(gap ORDER BY seq_no) FILTER (action_type = 1), 100000) AS gap_1,
        coalesce(last(gap ORDER BY seq_no) FILTER (action_type = 2), 100000) AS gap_2,
        coalesce(last(gap ORDER BY seq_no) FILTER (action_type = 3), 100000) AS gap_3,
        coalesce(last(gap ORDER BY seq_no) FILTER (action_type = 4), 100000) AS gap_4,
        coalesce(last(gap ORDER BY seq_no) FILTER (action_type = 5), 100000) AS gap_5,
        coalesce(last(gap ORDER BY seq_no) FILTER (action_type = 6), 100000) AS gap_6,
        avg(dwell) FILTER (action_type = 6) AS usual_6,
        avg(dwell) AS usual
    FROM {{action_timeline}}
    GROUP BY userid
) USING (userid)
