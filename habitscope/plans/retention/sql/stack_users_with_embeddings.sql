SELECT *
FROM (
    SELECT 'train' AS origin, uid, whether_to_keep, video_nums_0
    FROM {{viewer_spine}} JOIN {{viewer_breadth}} USING (uid)
    UNION ALL
    SELECT 'test', uid, NULL, count(*) FROM video_log_test GROUP BY uid
)
LEFT JOIN {{known_embeddings}} USING (uid)
