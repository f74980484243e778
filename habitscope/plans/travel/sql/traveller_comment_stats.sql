SELECT
    userid,
    coalesce(least_rating, 0) AS rating_min,
    coalesce(ratings, 0) AS rating_count,
    coalesce(orphans, 0) AS orphan_count,
    coalesce(mean_id, 0) AS orphan_orderid_mean,
    coalesce(mean_id, 0) - orderid_max AS orphan_orderid_offset
FROM {{traveller_order_stats}}
LEFT JOIN (
    SELECT userid, min(rating) AS least_rating, count(*) AS ratings
    FROM user_comments
    WHERE NOT isnan(rating)
    GROUP BY userid
) USING (userid)
LEFT JOIN (
    SELECT userid, count(*) AS orphans, CAST(sum(orderid) AS DOUBLE) / count(orderid) AS mean_id
    FROM {{orphan_comments}}
    GROUP BY userid
) USING (userid)
