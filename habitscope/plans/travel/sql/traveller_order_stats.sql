SELECT
    userid,
    count(orderid) AS history_count,
    coalesce(min(order_time), 0) AS first_order_time,
    coalesce(max(order_time), 0) AS last_order_time,
    CAST(coalesce(sum(orders.order_type), 0) AS BIGINT) AS order_type_sum,
    coalesce(max(orderid), 0) AS orderid_max,
    count(*) FILTER (orderid < previous_id) AS orderid_drops,
    coalesce(stddev_samp(userid / nullif(orderid, 0)), 0) AS id_ratio_std
FROM order_future
LEFT JOIN (
    SELECT *, lag(orderid) OVER (PARTITION BY userid ORDER BY order_time, orderid) AS previous_id
    FROM order_history
) AS orders USING (userid)
GROUP BY userid
