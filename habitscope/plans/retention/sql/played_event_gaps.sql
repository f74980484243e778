SELECT
    uid, timestamp_of_behavior,
    (timestamp_of_behavior - lag(timestamp_of_behavior) OVER in_time) / 1000 AS played_gap
FROM {{parsed_events}}
WHERE played
WINDOW in_time AS (PARTITION BY uid ORDER BY timestamp_of_behavior)
