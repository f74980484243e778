WITH events AS {{parsed_events}},
measures (measure_name, x) AS (
    SELECT 'video_duration', CAST(video_duration AS DOUBLE) FROM events
    UNION ALL SELECT 'video_playback_time', video_playback_time FROM events
    UNION ALL SELECT 'age_days', age_days FROM events
)
SELECT
    measure_name,
    count(x) AS value_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25,
    quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM (VALUES ('video_duration'), ('video_playback_time'), ('age_days')) AS listed (measure_name)
LEFT JOIN measures USING (measure_name)
GROUP BY measure_name
