SELECT userid, action_type, action_time FROM travel_actions
UNION ALL
SELECT userid, order_type + 10, order_time FROM order_history
