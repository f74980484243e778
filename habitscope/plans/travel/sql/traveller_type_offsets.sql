SELECT
    userid,
    last_time_6 - last_time_5 AS last_diff_6_5,
    first_time_6 - first_time_5 AS first_diff_6_5,
    last_diff_6_5 / nullif(first_diff_6_5, 0) AS diff_ratio_6_5,
    last_diff_6_5 - first_diff_6_5 AS diff_change_6_5,
    last_time_7 - last_time_5 AS last_diff_7_5,
    first_time_7 - first_time_5 AS first_diff_7_5,
    last_diff_7_5 / nullif(first_diff_7_5, 0) AS diff_ratio_7_5,
    last_diff_7_5 - first_diff_7_5 AS diff_change_7_5
FROM {{traveller_type_timing}}
