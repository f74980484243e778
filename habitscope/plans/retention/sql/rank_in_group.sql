SELECT
    uid,
    row_number() OVER (
        PARTITION BY uid ORDER BY video_playback_time DESC NULLS LAST, timestamp_of_behavior, vid
    ) - 1 AS play_rank,
    vid, timestamp_of_behavior, video_playback_time
FROM {{parsed_events}}
