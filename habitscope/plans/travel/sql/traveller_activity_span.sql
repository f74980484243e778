SELECT
    userid, early_time, last_time, action_count,
    CAST(month(instant) AS INTEGER) AS last_month,
    CAST(day(instant) AS INTEGER) AS last_day,
    CAST(isodow(instant) - 1 AS INTEGER) AS last_weekday,
    CAST(hour(instant) AS INTEGER) AS last_hour,
    CAST(minute(instant) AS INTEGER) AS last_minute,
    CAST(second(instant) AS INTEGER) AS last_second,
    last_hour + last_minute / 60 AS tm_hour,
    round(sin(2 * pi() * (tm_hour - 12) / 24), 12) AS tm_hour_sin,
    round(cos(2 * pi() * (tm_hour - 12) / 24), 12) AS tm_hour_cos,
    last_day + last_hour / 24 AS tm_day,
    round(sin(2 * pi() * (tm_day - 30) / 30), 12) AS tm_day_sin,
    round(cos(2 * pi() * (tm_day - 30) / 30), 12) AS tm_day_cos
FROM (
    SELECT
        userid,
        coalesce(min(action_time), 0) AS early_time,
        coalesce(max(action_time), 0) AS last_time,
        count(action_time) AS action_count,
        make_timestamp(last_time * 1000000) AS instant
    FROM order_future LEFT JOIN {{merged_timeline}} USING (userid)
    GROUP BY userid
)
