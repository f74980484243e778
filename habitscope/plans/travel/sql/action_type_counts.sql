SELECT
    userid,
    count(*) FILTER (action_type = 1) AS action_type_1,
    count(*) FILTER (action_type = 2) AS action_type_2,
    count(*) FILTER (action_type = 3) AS action_type_3,
    count(*) FILTER (action_type = 4) AS action_type_4,
    count(*) FILTER (action_type = 5) AS action_type_5,
    count(*) FILTER (action_type = 6) AS action_type_6,
    count(*) FILTER (action_type = 7) AS action_type_7,
    count(*) FILTER (action_type = 8) AS action_type_8,
    count(*) FILTER (action_type = 9) AS action_type_9,
    count(*) FILTER (action_type = 10) AS action_type_10,
    count(*) FILTER (action_type = 11) AS action_type_11
FROM {{merged_timeline}}
GROUP BY userid
