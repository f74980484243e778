SELECT
    uid,
    count(*) AS event_count,
    count(DISTINCT vid) AS video_count,
    min(timestamp_of_behavior) AS first_time,
    max(timestamp_of_behavior) AS last_time
FROM {{read_event_log}}
GROUP BY uid
