SELECT
    userid,
    coalesce(gender, '-1') AS gender,
    coalesce(province, '-1') AS province,
    coalesce(age, '-1') AS age,
    origin
FROM user_profiles
