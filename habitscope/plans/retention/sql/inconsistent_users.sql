SELECT *
FROM (
    SELECT
        uid,
        count(*) AS event_count,
        count(DISTINCT nullif(nullif(gender, '-'), '')) AS genders,
        count(DISTINCT nullif(nullif(age, '-'), '')) AS ages,
        count(DISTINCT nullif(nullif(education, '-'), '')) AS educations,
        count(DISTINCT nullif(nullif(whether_to_keep, '-'), '')) AS label_values,
        count(DISTINCT floor(timestamp_of_behavior / 86400000)) AS active_days
    FROM video_log
    GROUP BY uid
)
WHERE greatest(genders, ages, educations, label_values, active_days) > 1
