SELECT
    vid,
    count(*) AS video_play_counts,
    count(DISTINCT uid) AS video_play_people_nums,
    count(DISTINCT CAST(action_date AS DATE)) AS active_days,
    avg(completion) AS one_video_play_per
FROM {{parsed_events}}
GROUP BY vid
