SELECT
    uid,
    count(*) AS video_nums_0,
    nullif(count(*) FILTER (played), 0) AS video_nums,
    CAST(sum(is_show) AS BIGINT) AS show_counts,
    CAST(sum(is_click) AS BIGINT) AS click_counts,
    CAST(sum(is_like) AS BIGINT) AS like_counts,
    CAST(sum(is_comment) AS BIGINT) AS comment_counts,
    CAST(sum(is_forward) AS BIGINT) AS forward_counts,
    sum(video_playback_time) AS video_playback_time_sum,
    min(timestamp_of_behavior) AS first_time,
    max(timestamp_of_behavior) AS last_time
FROM {{parsed_events}}
GROUP BY uid
