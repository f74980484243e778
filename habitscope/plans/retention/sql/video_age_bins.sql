SELECT
    *,
    CASE
        WHEN mean_age_days IS NULL OR mean_age_days <= 0 THEN NULL
        WHEN mean_age_days <= quantile_cont(mean_age_days, 0.25) OVER () THEN 0
        WHEN mean_age_days <= quantile_cont(mean_age_days, 0.5) OVER () THEN 1
        WHEN mean_age_days <= quantile_cont(mean_age_days, 0.75) OVER () THEN 2
        ELSE 3
    END AS age_bin
FROM (
    SELECT vid, avg(action_time - upload_time) / 86400 AS mean_age_days
    FROM {{parsed_events}}
    GROUP BY vid
)
