SELECT
    date_trunc('hour', action_date) AS hour_start,
    count(*) AS event_count,
    count(*) FILTER (played) AS played_count,
    count(*) FILTER (whether_to_keep IN (0, 1)) AS labelled_count,
    avg(whether_to_keep) FILTER (whether_to_keep IN (0, 1)) AS keep_proba
FROM {{parsed_events}}
GROUP BY hour_start
