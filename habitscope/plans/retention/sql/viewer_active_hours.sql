SELECT
    uid,
    CAST(min(hour(action_date)) AS INTEGER) AS min_play_hour,
    CAST(max(hour(action_date)) AS INTEGER) AS max_play_hour,
    CAST(min(minute(action_date)) AS INTEGER) AS min_play_min,
    CAST(max(minute(action_date)) AS INTEGER) AS max_play_min,
    CAST(min(hour(action_date)) FILTER (played) AS INTEGER) AS min_valid_play_hour,
    CAST(max(hour(action_date)) FILTER (played) AS INTEGER) AS max_valid_play_hour,
    max_play_hour - min_play_hour AS hour_delta,
    max_valid_play_hour - min_valid_play_hour AS valid_hour_delta
FROM {{parsed_events}}
GROUP BY uid
