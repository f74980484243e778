SELECT
    userid,
    count(*) FILTER (action_type = 6 AND type_step = 1 AND dwell < 1000) AS transition_count
FROM order_future LEFT JOIN {{action_timeline}} USING (userid)
GROUP BY userid
