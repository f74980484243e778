WITH scores (score_name, uid, score) AS (
    SELECT 'event_count', uid, CAST(count(*) AS DOUBLE) FROM video_log GROUP BY uid
    UNION ALL SELECT 'last_event_time', uid, max(timestamp_of_behavior) FROM video_log GROUP BY uid
    UNION ALL SELECT 'class_emb_0', uid, class_emb_0 FROM {{known_embeddings}}
),
ranked AS (
    SELECT
        score_name,
        whether_to_keep = 1 AS kept,
        rank() OVER (PARTITION BY score_name ORDER BY score)
            + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM scores JOIN {{viewer_spine}} USING (uid)
    WHERE whether_to_keep IN (0, 1) AND score IS NOT NULL
)
SELECT
    score_name,
    count(*) FILTER (kept) AS positives,
    count(*) FILTER (NOT kept) AS negatives,
    (avg(mid_rank) FILTER (kept) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (VALUES ('event_count'), ('last_event_time'), ('class_emb_0')) AS listed (score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
