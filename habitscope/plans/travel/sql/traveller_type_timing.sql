SELECT
    userid,
    coalesce(avg(dwell) FILTER (action_type = 5), 0) AS dwell_mean_5,
    coalesce(quantile_cont(dwell, 0.5) FILTER (action_type = 5), 0) AS dwell_median_5,
    coalesce(max(dwell) FILTER (action_type = 5), 0) AS dwell_max_5,
    coalesce(min(dwell) FILTER (action_type = 5), 0) AS dwell_min_5,
    coalesce(stddev_samp(dwell) FILTER (action_type = 5), 0) AS dwell_std_5,
    coalesce(avg(gap) FILTER (action_type = 5), 0) AS gap_mean_5,
    coalesce(quantile_cont(gap, 0.5) FILTER (action_type = 5), 0) AS gap_median_5,
    coalesce(max(gap) FILTER (action_type = 5), 0) AS gap_max_5,
    coalesce(min(gap) FILTER (action_type = 5), 0) AS gap_min_5,
    coalesce(stddev_samp(gap) FILTER (action_type = 5), 0) AS gap_std_5,
    coalesce(avg(dwell) FILTER (action_type = 6), 0) AS dwell_mean_6,
    coalesce(quantile_cont(dwell, 0.5) FILTER (action_type = 6), 0) AS dwell_median_6,
    coalesce(max(dwell) FILTER (action_type = 6), 0) AS dwell_max_6,
    coalesce(min(dwell) FILTER (action_type = 6), 0) AS dwell_min_6,
    coalesce(stddev_samp(dwell) FILTER (action_type = 6), 0) AS dwell_std_6,
    coalesce(avg(gap) FILTER (action_type = 6), 0) AS gap_mean_6,
    coalesce(quantile_cont(gap, 0.5) FILTER (action_type = 6), 0) AS gap_median_6,
    coalesce(max(gap) FILTER (action_type = 6), 0) AS gap_max_6,
    coalesce(min(gap) FILTER (action_type = 6), 0) AS gap_min_6,
    coalesce(stddev_samp(gap) FILTER (action_type = 6), 0) AS gap_std_6,
    coalesce(avg(dwell) FILTER (action_type = 7), 0) AS dwell_mean_7,
    coalesce(quantile_cont(dwell, 0.5) FILTER (action_type = 7), 0) AS dwell_median_7,
    coalesce(max(dwell) FILTER (action_type = 7), 0) AS dwell_max_7,
    coalesce(min(dwell) FILTER (action_type = 7), 0) AS dwell_min_7,
    coalesce(stddev_samp(dwell) FILTER (action_type = 7), 0) AS dwell_std_7,
    coalesce(avg(gap) FILTER (action_type = 7), 0) AS gap_mean_7,
    coalesce(quantile_cont(gap, 0.5) FILTER (action_type = 7), 0) AS gap_median_7,
    coalesce(max(gap) FILTER (action_type = 7), 0) AS gap_max_7,
    coalesce(min(gap) FILTER (action_type = 7), 0) AS gap_min_7,
    coalesce(stddev_samp(gap) FILTER (action_type = 7), 0) AS gap_std_7,
    coalesce(avg(dwell) FILTER (action_type = 10), 0) AS dwell_mean_10,
    coalesce(max(dwell) FILTER (action_type = 10), 0) AS dwell_max_10,
    coalesce(min(dwell) FILTER (action_type = 10), 0) AS dwell_min_10,
    coalesce(stddev_samp(dwell) FILTER (action_type = 10), 0) AS dwell_std_10,
    coalesce(avg(gap) FILTER (action_type = 10), 0) AS gap_mean_10,
    coalesce(max(gap) FILTER (action_type = 10), 0) AS gap_max_10,
    coalesce(min(gap) FILTER (action_type = 10), 0) AS gap_min_10,
    coalesce(stddev_samp(gap) FILTER (action_type = 10), 0) AS gap_std_10,
    coalesce(min(action_time) FILTER (action_type = 5), 0) AS first_time_5,
    coalesce(max(action_time) FILTER (action_type = 5), 0) AS last_time_5,
    coalesce(min(action_time) FILTER (action_type = 6), 0) AS first_time_6,
    coalesce(max(action_time) FILTER (action_type = 6), 0) AS last_time_6,
    coalesce(min(action_time) FILTER (action_type = 7), 0) AS first_time_7,
    coalesce(max(action_time) FILTER (action_type = 7), 0) AS last_time_7
FROM order_future LEFT JOIN {{action_timeline}} USING (userid)
GROUP BY userid
