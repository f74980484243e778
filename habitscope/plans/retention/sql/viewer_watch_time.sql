SELECT
    uid,
    offered AS video_duration_sum,
    started AS video_duration_sum_no_0,
    watched AS video_playback_time_sum,
    round_even(watched / nullif(offered, 0) * 1000, 0) / 1000 AS video_play_sum_per,
    round_even(started / nullif(offered, 0) * 1000, 0) / 1000 AS valid_video_play_sum_per,
    round_even(watched / nullif(plays, 0) * 1000, 0) / 1000 AS video_play_mean,
    round_even(started / nullif(plays, 0) * 1000, 0) / 1000 AS video_duration_mean,
    skipped AS play_0_video_nums,
    round_even(skipped / nullif(events, 0) * 1000, 0) / 1000 AS play_0_video_nums_per
FROM (
    SELECT
        uid,
        count(*) AS events,
        count(*) FILTER (played) AS plays,
        nullif(count(*) FILTER (video_playback_time = 0), 0) AS skipped,
        CAST(sum(video_duration) AS BIGINT) AS offered,
        CAST(sum(video_duration) FILTER (played) AS BIGINT) AS started,
        sum(video_playback_time) AS watched
    FROM {{parsed_events}}
    GROUP BY uid
)
