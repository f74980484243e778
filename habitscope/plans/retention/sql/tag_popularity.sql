SELECT tag, count(*) AS times_met, count(DISTINCT vid) AS video_count
FROM {{tags_met}}
GROUP BY tag
