SELECT
    *,
    CAST(
        video_count_creator >= avg(video_count_creator) OVER ()
        AND creator_fans_num >= avg(creator_fans_num) OVER ()
        AND creator_play_times >= avg(creator_play_times) OVER ()
        AS INTEGER
    ) AS whether_hot_creator
FROM (
    SELECT
        creator,
        count(DISTINCT vid) AS video_count_creator,
        count(DISTINCT uid) AS creator_fans_num,
        count(*) AS creator_play_times
    FROM video_log
    WHERE creator NOT IN ('', '-')
    GROUP BY creator
)
