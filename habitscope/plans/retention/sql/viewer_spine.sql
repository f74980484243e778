SELECT uid, gender, age, education, whether_to_keep
FROM {{clean_event_log}}
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY timestamp_of_behavior, age, education, whether_to_keep NULLS LAST
) = 1
