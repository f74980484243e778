SELECT *, point_time - lag(point_time) OVER (PARTITION BY userid ORDER BY point_time) AS gap
FROM (
    SELECT userid, order_time AS point_time FROM order_history
    UNION
    SELECT userid, max(action_time) FROM {{merged_timeline}} GROUP BY userid
)
