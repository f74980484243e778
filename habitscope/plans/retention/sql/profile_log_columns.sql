WITH cells (column_name, raw) AS (
    SELECT 'uid', CAST(uid AS VARCHAR) FROM video_log
    UNION ALL SELECT 'gender', gender FROM video_log
    UNION ALL SELECT 'age', age FROM video_log
    UNION ALL SELECT 'education', education FROM video_log
    UNION ALL SELECT 'territory_code', territory_code FROM video_log
    UNION ALL SELECT 'whether_to_keep', whether_to_keep FROM video_log
    UNION ALL SELECT 'installation_channel', installation_channel FROM video_log
    UNION ALL SELECT 'vid', CAST(vid AS VARCHAR) FROM video_log
    UNION ALL SELECT 'classification', classification FROM video_log
    UNION ALL SELECT 'tag', tag FROM video_log
    UNION ALL SELECT 'creator', creator FROM video_log
    UNION ALL SELECT 'upload_time', CAST(upload_time AS VARCHAR) FROM video_log
    UNION ALL SELECT 'video_duration', video_duration FROM video_log
    UNION ALL SELECT 'is_show', is_show FROM video_log
    UNION ALL SELECT 'is_click', is_click FROM video_log
    UNION ALL SELECT 'recommended_type', recommended_type FROM video_log
    UNION ALL SELECT 'video_playback_time', video_playback_time FROM video_log
    UNION ALL SELECT 'timestamp_of_behavior', CAST(timestamp_of_behavior AS VARCHAR) FROM video_log
    UNION ALL SELECT 'is_comment', is_comment FROM video_log
    UNION ALL SELECT 'is_like', is_like FROM video_log
    UNION ALL SELECT 'is_forward', is_forward FROM video_log
),
counted AS (
    SELECT
        column_name,
        count(*) AS row_count,
        count(*) - count(cell) AS missing_count,
        count(DISTINCT cell) AS distinct_count
    FROM (
        SELECT *, if(raw = '' OR (raw = '-' AND column_name <> 'is_show'), NULL, raw) AS cell
        FROM cells
    )
    GROUP BY column_name
)
SELECT *, missing_count = row_count OR (distinct_count = 1 AND missing_count = 0) AS is_constant
FROM counted
