SELECT
    *,
    right(action_str, 8) AS last_8_str,
    (length(action_str) - length(replace(action_str, '5678', ''))) // 4 AS pattern_count
FROM (
    SELECT
        userid,
        string_agg(CAST(action_type AS VARCHAR), '' ORDER BY action_time, action_type) AS action_str
    FROM {{merged_timeline}}
    GROUP BY userid
)
