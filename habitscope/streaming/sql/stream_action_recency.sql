SELECT
    userid,
    action_type,
    count(*) AS event_count,
    max(action_time) AS last_time,
    min(t.before_last) AS before_last,
    count(*) FILTER (t.before_last < 600) AS within_600,
    count(*) FILTER (t.before_last < 1800) AS within_1800,
    count(*) FILTER (t.before_last < 3600) AS within_3600
FROM {{action_timeline}} AS t
GROUP BY userid, action_type
