SELECT
    row_number() OVER (ORDER BY uid, timestamp_of_behavior, vid) - 1 AS row_no,
    uid, timestamp_of_behavior, vid
FROM video_log
