SELECT * EXCLUDE (origin)
FROM order_history
QUALIFY row_number() OVER (
    PARTITION BY userid, order_type
    ORDER BY order_time DESC, orderid DESC, country DESC NULLS FIRST, continent DESC NULLS FIRST
) = 1
