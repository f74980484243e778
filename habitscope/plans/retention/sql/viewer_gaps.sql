SELECT
    uid,
    max(gap) AS action_time_diff_max,
    avg(gap) AS action_time_diff_mean,
    stddev_samp(gap) AS action_time_diff_std,
    max(gap_to_alike) FILTER (played) AS valid_action_time_diff_max,
    min(gap_to_alike) FILTER (played) AS valid_action_time_diff_min,
    avg(gap_to_alike) FILTER (played) AS valid_action_time_diff_mean,
    stddev_samp(gap_to_alike) FILTER (played) AS valid_action_time_diff_std
FROM (
    SELECT
        uid,
        played,
        (ms - lag(ms) OVER (PARTITION BY uid ORDER BY ms)) / 1000 AS gap,
        (ms - lag(ms) OVER (PARTITION BY uid, played ORDER BY ms)) / 1000 AS gap_to_alike
    FROM (SELECT *, timestamp_of_behavior AS ms FROM {{parsed_events}})
)
GROUP BY uid
