SELECT
    userid,
    users.origin,
    if(users.origin = 'test', -1, order_type) AS order_type,
    CAST(coalesce(gender_code, 0) AS INTEGER) AS gender,
    CAST(coalesce(province_code, 0) AS INTEGER) AS province,
    CAST(coalesce(age_code, 0) AS INTEGER) AS age,
    nullif(ext_1, 'NaN'::DOUBLE) AS ext_1,
    nullif(ext_2, 'NaN'::DOUBLE) AS ext_2,
    nullif(ext_3, 'NaN'::DOUBLE) AS ext_3,
    nullif(ext_4, 'NaN'::DOUBLE) AS ext_4
FROM order_future AS users
LEFT JOIN (
    SELECT
        userid,
        dense_rank() OVER (ORDER BY gender NULLS LAST) - 1 AS gender_code,
        dense_rank() OVER (ORDER BY province NULLS LAST) - 1 AS province_code,
        dense_rank() OVER (ORDER BY age NULLS LAST) - 1 AS age_code
    FROM user_profiles
) USING (userid)
LEFT JOIN external_features USING (userid)
