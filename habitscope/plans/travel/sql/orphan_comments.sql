SELECT * REPLACE (nullif(rating, 'NaN'::DOUBLE) AS rating)
FROM user_comments
WHERE orderid IS NULL OR orderid NOT IN (SELECT orderid FROM order_history)
