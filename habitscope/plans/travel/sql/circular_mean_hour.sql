SELECT
    *,
    sin_mean * sin_mean + cos_mean * cos_mean AS concentration,
    CASE
        WHEN cos_mean > 0 THEN atan(sin_mean / cos_mean)
        WHEN cos_mean < 0 THEN atan(sin_mean / cos_mean) + pi()
        WHEN sin_mean <> 0 THEN sign(sin_mean) * pi() / 2
    END AS mean_angle
FROM (
    SELECT
        userid,
        action_type,
        round(avg(sin(angle)), 12) AS sin_mean,
        round(avg(cos(angle)), 12) AS cos_mean
    FROM (
        SELECT *, 2 * pi() * (hour(instant) + minute(instant) / 60 - 12) / 24 AS angle
        FROM (SELECT *, make_timestamp(action_time * 1000000) AS instant FROM travel_actions)
    )
    WHERE action_type IN (5, 6, 7)
    GROUP BY userid, action_type
)
