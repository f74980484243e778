SELECT
    userid, from_end, action_type, action_time,
    CAST(hour(min(instant) OVER (PARTITION BY userid)) AS INTEGER) AS tail_hour,
    CAST(minute(min(instant) OVER (PARTITION BY userid)) AS INTEGER) AS tail_minute,
    CAST(second(min(instant) OVER (PARTITION BY userid)) AS INTEGER) AS tail_second
FROM (
    SELECT
        *,
        make_timestamp(action_time * 1000000) AS instant,
        CAST(count(*) OVER (PARTITION BY userid) - seq_no AS INTEGER) AS from_end
    FROM {{action_timeline}}
)
WHERE from_end <= 2
