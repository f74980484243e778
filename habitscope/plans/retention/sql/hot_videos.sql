SELECT
    * EXCLUDE (active_days),
    if(
        video_play_counts >= avg(video_play_counts) OVER ()
        AND video_play_people_nums >= avg(video_play_people_nums) OVER ()
        AND one_video_play_per >= avg(one_video_play_per) OVER (),
        1, 0
    ) AS whether_hot_video
FROM {{merge_daily_video_stats}}
