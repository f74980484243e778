SELECT
    uid,
    avg(completion) AS video_play_per_mean,
    stddev_samp(completion) AS video_play_per_std,
    avg(completion) FILTER (played) AS video_play_per_mean_no_0,
    stddev_samp(completion) FILTER (played) AS video_play_per_std_no_0,
    nullif(count(*) FILTER (completion <= 0.3), 0) AS valid_play_count_30m,
    nullif(count(*) FILTER (completion > 0.3), 0) AS valid_play_count_30,
    nullif(count(*) FILTER (completion > 0.5), 0) AS valid_play_count_50,
    nullif(count(*) FILTER (completion > 0.7), 0) AS valid_play_count_70
FROM {{parsed_events}}
GROUP BY uid
