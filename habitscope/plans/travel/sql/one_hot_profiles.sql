SELECT
    userid, gender, province, origin,
    if(age = '00s', 1, 0) AS age_00s,
    if(age = '60s', 1, 0) AS age_60s,
    if(age = '70s', 1, 0) AS age_70s,
    if(age = '80s', 1, 0) AS age_80s,
    if(age = '90s', 1, 0) AS age_90s
FROM user_profiles
