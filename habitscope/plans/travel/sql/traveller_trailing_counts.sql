SELECT
    userid,
    count(*) FILTER (action_type = 5 AND before_last < 600) AS type_5_within_600,
    count(*) FILTER (action_type = 6 AND before_last < 600) AS type_6_within_600,
    count(*) FILTER (action_type = 7 AND before_last < 600) AS type_7_within_600,
    count(*) FILTER (action_type = 5 AND before_last < 1800) AS type_5_within_1800,
    count(*) FILTER (action_type = 6 AND before_last < 1800) AS type_6_within_1800,
    count(*) FILTER (action_type = 7 AND before_last < 1800) AS type_7_within_1800,
    count(*) FILTER (action_type = 5 AND before_last < 3600) AS type_5_within_3600,
    count(*) FILTER (action_type = 6 AND before_last < 3600) AS type_6_within_3600,
    count(*) FILTER (action_type = 7 AND before_last < 3600) AS type_7_within_3600,
    count(*) FILTER (action_type = 5 AND before_last < 36000) AS type_5_within_36000,
    count(*) FILTER (action_type = 6 AND before_last < 36000) AS type_6_within_36000,
    count(*) FILTER (action_type = 7 AND before_last < 36000) AS type_7_within_36000,
    count(*) FILTER (action_type = 5 AND before_last < 100000) AS type_5_within_100000,
    count(*) FILTER (action_type = 6 AND before_last < 100000) AS type_6_within_100000,
    count(*) FILTER (action_type = 7 AND before_last < 100000) AS type_7_within_100000,
    count(*) FILTER (action_type = 5 AND before_last < 100000000) AS type_5_within_100000000,
    count(*) FILTER (action_type = 6 AND before_last < 100000000) AS type_6_within_100000000,
    count(*) FILTER (action_type = 7 AND before_last < 100000000) AS type_7_within_100000000
FROM order_future LEFT JOIN {{action_timeline}} USING (userid)
GROUP BY userid
