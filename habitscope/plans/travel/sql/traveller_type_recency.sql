SELECT
    userid,
    coalesce(since_1, 0) AS action_last_1,
    coalesce(since_2, 0) AS action_last_2,
    coalesce(since_3, 0) AS action_last_3,
    coalesce(since_4, 0) AS action_last_4,
    coalesce(since_5, 0) AS action_last_5,
    coalesce(since_6, 0) AS action_last_6,
    coalesce(since_7, 0) AS action_last_7,
    coalesce(since_8, 0) AS action_last_8,
    coalesce(since_9, 0) AS action_last_9,
    coalesce(since_10, 0) AS action_last_10,
    coalesce(since_11, 0) AS action_last_11,
    action_last_5 - action_last_6 AS action_last_5_6,
    action_last_1 - action_last_5 AS action_last_1_5,
    action_last_1 - action_last_7 AS action_last_1_7
FROM order_future
LEFT JOIN (
    SELECT
        userid,
        coalesce(min(before_last) FILTER (action_type = 1), 100000) AS since_1,
        coalesce(min(before_last) FILTER (action_type = 2), 100000) AS since_2,
        coalesce(min(before_last) FILTER (action_type = 3), 100000) AS since_3,
        coalesce(min(before_last) FILTER (action_type = 4), 100000) AS since_4,
        coalesce(min(before_last) FILTER (action_type = 5), 100000) AS since_5,
        coalesce(min(before_last) FILTER (action_type = 6), 100000) AS since_6,
        coalesce(min(before_last) FILTER (action_type = 7), 100000) AS since_7,
        coalesce(min(before_last) FILTER (action_type = 8), 100000) AS since_8,
        coalesce(min(before_last) FILTER (action_type = 9), 100000) AS since_9,
        coalesce(min(before_last) FILTER (action_type = 10), 100000) AS since_10,
        coalesce(min(before_last) FILTER (action_type = 11), 100000) AS since_11
    FROM {{action_timeline}}
    GROUP BY userid
) USING (userid)
