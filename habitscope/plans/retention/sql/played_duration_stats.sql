SELECT *
FROM (SELECT uid FROM user_embeddings)
LEFT JOIN (
    SELECT
        uid,
        avg(video_duration) AS played_duration_mean,
        CAST(sum(video_duration) AS BIGINT) AS played_duration_sum,
        count(*) AS played_duration_count,
        max(video_duration) AS played_duration_max,
        min(video_duration) AS played_duration_min,
        stddev_samp(video_duration) AS played_duration_std
    FROM {{parsed_events}}
    WHERE played AND video_duration IS NOT NULL
    GROUP BY uid
) USING (uid)
