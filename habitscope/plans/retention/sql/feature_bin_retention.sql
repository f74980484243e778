WITH users AS (
    SELECT whether_to_keep, round(COLUMNS(* EXCLUDE (uid, whether_to_keep))::DOUBLE, 9)
    FROM {{retention_features}}
    WHERE whether_to_keep IN (0, 1)
), listed AS (
    FROM users UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE whether_to_keep)))
), edged AS (
    SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature_name) AS q
    FROM listed
)
SELECT
    feature_name,
    coalesce((q[1] < value)::INT + (q[2] < value)::INT + (q[3] < value)::INT, -1) AS bin_no,
    min(value) AS min_value,
    max(value) AS max_value,
    count(*) AS user_count,
    count(*) FILTER (whether_to_keep = 1) AS kept_count,
    avg(whether_to_keep) AS keep_proba
FROM edged
GROUP BY ALL
