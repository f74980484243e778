SELECT
    uid,
    all_tag_counts,
    round_even(all_tag_counts / nullif(video_nums_0, 0) * 1000, 0) / 1000 AS mean_tag_0,
    round_even(all_tag_counts / nullif(video_nums, 0) * 1000, 0) / 1000 AS mean_tag
FROM {{viewer_breadth}}
LEFT JOIN (
    SELECT uid, count(DISTINCT tag) AS all_tag_counts FROM {{tags_met}} GROUP BY uid
) USING (uid)
