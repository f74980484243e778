WITH events AS {{parsed_events}},
creators AS (
    SELECT
        creator,
        count(video_playback_time) AS play_count,
        count(DISTINCT video_playback_time) AS play_nunique,
        quantile_cont(video_playback_time, 0.5) AS play_median,
        avg(video_playback_time) AS play_mean,
        coalesce(sum(video_playback_time), 0) AS play_sum,
        max(video_playback_time) AS play_max,
        min(video_playback_time) AS play_min,
        stddev_samp(video_playback_time) AS play_std
    FROM events
    GROUP BY creator
)
SELECT uid, vid, timestamp_of_behavior, creator, video_playback_time, creators.* EXCLUDE (creator)
FROM events LEFT JOIN creators USING (creator)
