SELECT
    userid, orderid, order_time,
    (
        SELECT count(*)
        FROM travel_actions AS a
        WHERE a.userid = o.userid AND floor(a.action_time / 86400) = floor(o.order_time / 86400)
    ) AS same_day_actions
FROM order_history AS o
