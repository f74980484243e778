SELECT
    userid, action_type, action_time,
    CAST(month(instant) AS INTEGER) AS "month",
    CAST(day(instant) AS INTEGER) AS "day",
    CAST(isodow(instant) - 1 AS INTEGER) AS "weekday",
    CAST(hour(instant) AS INTEGER) AS "hour",
    CAST(minute(instant) AS INTEGER) AS "minute",
    CAST(second(instant) AS INTEGER) AS "second",
    sin(2 * pi() * (hour(instant) + minute(instant) / 60 - 12) / 24) AS tm_hour_sin,
    cos(2 * pi() * (hour(instant) + minute(instant) / 60 - 12) / 24) AS tm_hour_cos
FROM (SELECT *, make_timestamp(action_time * 1000000) AS instant FROM {{merged_timeline}})
