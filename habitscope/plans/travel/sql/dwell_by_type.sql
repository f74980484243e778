SELECT
    userid,
    coalesce(avg(dwell) FILTER (action_type = 1), 100000) AS action_type_1,
    coalesce(avg(dwell) FILTER (action_type = 2), 100000) AS action_type_2,
    coalesce(avg(dwell) FILTER (action_type = 3), 100000) AS action_type_3,
    coalesce(avg(dwell) FILTER (action_type = 4), 100000) AS action_type_4,
    coalesce(avg(dwell) FILTER (action_type = 5), 100000) AS action_type_5,
    coalesce(avg(dwell) FILTER (action_type = 6), 100000) AS action_type_6,
    coalesce(avg(dwell) FILTER (action_type = 7), 100000) AS action_type_7,
    coalesce(avg(dwell) FILTER (action_type = 8), 100000) AS action_type_8,
    coalesce(avg(dwell) FILTER (action_type = 9), 100000) AS action_type_9,
    coalesce(avg(dwell) FILTER (action_type = 10), 100000) AS action_type_10,
    coalesce(avg(dwell) FILTER (action_type = 11), 100000) AS action_type_11
FROM {{action_timeline}}
GROUP BY userid
