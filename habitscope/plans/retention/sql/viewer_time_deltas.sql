SELECT
    uid,
    avg(DATE '2018-10-31' - CAST(action_date AS DATE)) AS action_time_delta_mean,
    stddev_samp(DATE '2018-10-31' - CAST(action_date AS DATE)) AS action_time_delta_std,
    avg(DATE '2018-10-31' - CAST(upload_date AS DATE)) AS upload_time_delta_mean,
    stddev_samp(DATE '2018-10-31' - CAST(upload_date AS DATE)) AS upload_time_delta_std,
    avg(age_days) AS action_upload_time_delta_mean,
    stddev_samp(age_days) AS action_upload_time_delta_std,
    avg(age_days) FILTER (played) AS action_upload_time_delta_mean_no_0,
    stddev_samp(age_days) FILTER (played) AS action_upload_time_delta_std_no_0
FROM {{parsed_events}}
GROUP BY uid
