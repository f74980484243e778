SELECT
    userid, seq_no, action_type, action_time, gap, dwell,
    gap - lag(gap) OVER numbered AS gap_change,
    dwell - lag(dwell) OVER numbered AS dwell_change,
    lag(action_type) OVER numbered - action_type AS type_step,
    max(action_time) OVER (PARTITION BY userid) - action_time AS before_last
FROM (
    SELECT
        *,
        row_number() OVER in_order - 1 AS seq_no,
        action_time - lag(action_time) OVER in_order AS gap,
        lead(action_time) OVER in_order - action_time AS dwell
    FROM {{merged_timeline}}
    WINDOW in_order AS (PARTITION BY userid ORDER BY action_time, action_type)
)
WINDOW numbered AS (PARTITION BY userid ORDER BY seq_no)
