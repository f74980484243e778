SELECT
    uid,
    count(*) AS recommended_type_counts,
    nullif(count(*) FILTER (played), 0) AS valid_recommended_type_counts,
    round_even(valid_recommended_type_counts / count(*) * 1000, 0) / 1000 AS recommond_sucess_per,
    max(events) FILTER (code = 0) AS recommended_type_0_counts,
    max(events) FILTER (code = 1) AS recommended_type_1_counts,
    max(events) FILTER (code = 2) AS recommended_type_2_counts,
    first(code ORDER BY events DESC, code) FILTER (code <= 2) AS max_recommond_type,
    first(code ORDER BY events, code) FILTER (code <= 2) AS min_recommond_type
FROM (
    SELECT
        uid,
        CAST(recommended_type AS INTEGER) AS code,
        count(*) AS events,
        bool_or(video_playback_time IS DISTINCT FROM 0) AS played
    FROM {{clean_event_log}}
    GROUP BY uid, code
)
GROUP BY uid
