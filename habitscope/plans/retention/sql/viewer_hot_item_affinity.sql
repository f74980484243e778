SELECT
    uid,
    count(DISTINCT creator) FILTER (whether_hot_creator = 1) AS hot_creator_nums,
    round_even(hot_creator_nums / nullif(count(DISTINCT creator), 0) * 1000, 0) / 1000
        AS hot_creator_nums_per,
    count(*) FILTER (whether_hot_video = 1) AS hot_video_nums,
    round_even(hot_video_nums / count(*) * 1000, 0) / 1000 AS hot_video_nums_per
FROM {{parsed_events}}
LEFT JOIN {{hot_creators}} USING (creator)
JOIN {{hot_videos}} USING (vid)
GROUP BY uid
