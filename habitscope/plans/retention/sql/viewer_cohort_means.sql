SELECT
    uid,
    avg(video_nums_0) OVER (PARTITION BY age) AS age_video_nums_imp,
    avg(video_nums_0) OVER (PARTITION BY gender) AS gender_video_nums_imp,
    avg(video_nums_0) OVER (PARTITION BY education) AS edu_video_nums_imp,
    avg(hour_delta) OVER (PARTITION BY age) AS age_hour_delta_imp,
    avg(hour_delta) OVER (PARTITION BY gender) AS gender_hour_delta_imp,
    avg(hour_delta) OVER (PARTITION BY education) AS edu_hour_delta_imp
FROM {{viewer_spine}}
JOIN {{viewer_breadth}} USING (uid)
JOIN {{viewer_active_hours}} USING (uid)
