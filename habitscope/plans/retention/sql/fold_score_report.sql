WITH scores AS (
    SELECT shuffled_fold AS fold, whether_to_keep = 1 AS kept, keep_proba AS score
    FROM {{assign_folds}}
    JOIN {{viewer_recency}} USING (uid)
    JOIN keep_priors ON lookup_name = 'action_day' AND category = CAST(action_day AS VARCHAR)
    WHERE NOT isnan(keep_proba)
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY fold ORDER BY score)
            + (count(*) OVER (PARTITION BY fold, score) - 1) / 2 AS mid_rank
    FROM scores
),
folds AS (
    SELECT
        fold,
        count(*) AS user_count,
        (avg(mid_rank) FILTER (kept) - (count(*) FILTER (kept) + 1) / 2)
            / nullif(count(*) FILTER (NOT kept), 0) AS auc,
        count(*) FILTER (kept = (score > 0.5)) / count(*) AS accuracy
    FROM ranked
    GROUP BY fold
)
SELECT *, avg(auc) OVER () AS mean_auc, avg(accuracy) OVER () AS mean_accuracy FROM folds
