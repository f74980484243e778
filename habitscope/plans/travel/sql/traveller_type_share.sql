SELECT
    userid,
    count(*) FILTER (action_type = 1) / count(*) AS type_share_1,
    count(*) FILTER (action_type = 2) / count(*) AS type_share_2,
    count(*) FILTER (action_type = 3) / count(*) AS type_share_3,
    count(*) FILTER (action_type = 4) / count(*) AS type_share_4,
    count(*) FILTER (action_type = 5) / count(*) AS type_share_5,
    count(*) FILTER (action_type = 6) / count(*) AS type_share_6,
    count(*) FILTER (action_type = 7) / count(*) AS type_share_7,
    count(*) FILTER (action_type = 8) / count(*) AS type_share_8,
    count(*) FILTER (action_type = 9) / count(*) AS type_share_9,
    count(*) FILTER (action_type = 10) / count(*) AS type_share_10,
    count(*) FILTER (action_type = 11) / count(*) AS type_share_11
FROM order_future LEFT JOIN {{merged_timeline}} USING (userid)
GROUP BY userid
