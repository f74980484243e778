SELECT
    uid,
    CAST(day(first_date) AS INTEGER) AS action_day,
    CAST(isodow(first_date) - 1 AS INTEGER) AS action_week,
    CAST(DATE '2018-10-31' - first_date AS INTEGER) AS action_time_delta,
    CAST(action_time_delta <= 1 AS INTEGER) AS before_1_day,
    CAST(action_time_delta <= 3 AS INTEGER) AS before_3_day,
    CAST(action_time_delta <= 5 AS INTEGER) AS before_5_day,
    CAST(action_time_delta <= 7 AS INTEGER) AS before_7_day,
    CAST(action_week IN (5, 6) AS INTEGER) AS is_weekend,
    if(action_time_delta = 0, CAST(latest_hour = 23 AS INTEGER), NULL) AS whether_before_1h,
    if(action_time_delta = 0, CAST(latest_hour IN (21, 22) AS INTEGER), NULL) AS whether_before_3h
FROM (
    SELECT uid, CAST(min(action_date) AS DATE) AS first_date, max(hour(action_date)) AS latest_hour
    FROM {{parsed_events}}
    GROUP BY uid
)
