SELECT uid, timestamp_of_behavior, vid, recommended_type
FROM {{parsed_events}}
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY timestamp_of_behavior, vid, recommended_type NULLS LAST
) = 1
