SELECT
    *,
    make_timestamp(action_time * 1000000) AS action_date,
    make_timestamp(upload_time * 1000000) AS upload_date,
    video_playback_time IS DISTINCT FROM 0 AS played,
    round_even(video_playback_time / nullif(video_duration, 0) * 1000, 0) / 1000 AS completion,
    (action_time - upload_time) / 86400 AS age_days
FROM (
    SELECT
        uid,
        vid,
        upload_time,
        timestamp_of_behavior,
        CAST(floor(timestamp_of_behavior / 1000) AS BIGINT) AS action_time,
        nullif(nullif(gender, '-'), '') AS gender,
        nullif(nullif(age, '-'), '') AS age,
        nullif(nullif(education, '-'), '') AS education,
        nullif(nullif(installation_channel, '-'), '') AS installation_channel,
        nullif(nullif(classification, '-'), '') AS classification,
        nullif(nullif(recommended_type, '-'), '') AS recommended_type,
        nullif(nullif(tag, '-'), '') AS tag,
        nullif(nullif(creator, '-'), '') AS creator,
        try_cast(regexp_extract(whether_to_keep, '^-?[0-9]+$') AS SMALLINT) AS whether_to_keep,
        try_cast(regexp_extract(is_click, '^-?[0-9]+$') AS SMALLINT) AS is_click,
        try_cast(regexp_extract(is_like, '^-?[0-9]+$') AS SMALLINT) AS is_like,
        try_cast(regexp_extract(is_comment, '^-?[0-9]+$') AS SMALLINT) AS is_comment,
        try_cast(regexp_extract(is_forward, '^-?[0-9]+$') AS SMALLINT) AS is_forward,
        try_cast(if(is_show = '-', '0', regexp_extract(is_show, '^-?[0-9]+$')) AS SMALLINT)
            AS is_show,
        try_cast(regexp_extract(video_duration, '^-?[0-9]+$') AS INTEGER) AS video_duration,
        try_cast(regexp_extract(video_playback_time, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
            AS video_playback_time
    FROM video_log
)
