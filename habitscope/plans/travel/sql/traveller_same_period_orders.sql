SELECT
    userid,
    count(*) FILTER (month(instant) = last_month) AS same_month_orders,
    count(*) FILTER (day(instant) = last_day) AS same_day_orders,
    count(*) FILTER (isodow(instant) - 1 = last_weekday) AS same_weekday_orders,
    count(*) FILTER (hour(instant) = last_hour) AS same_hour_orders,
    count(*) FILTER (minute(instant) = last_minute) AS same_minute_orders,
    count(*) FILTER (second(instant) = last_second) AS same_second_orders
FROM {{traveller_activity_span}}
LEFT JOIN (
    SELECT userid, make_timestamp(order_time * 1000000) AS instant FROM order_history
) USING (userid)
GROUP BY userid
