SELECT
    uid,
    try_cast(regexp_extract(whether_to_keep, '^-?[0-9]+$') AS SMALLINT) AS whether_to_keep,
    unnest([
        'installation_channel', 'action_hour', 'action_day', 'classification', 'education', 'age'
    ]) AS lookup_name,
    unnest([
        coalesce(nullif(installation_channel, ''), '-'),
        CAST(hour(epoch_ms(timestamp_of_behavior)) AS VARCHAR),
        CAST(day(epoch_ms(timestamp_of_behavior)) AS VARCHAR),
        coalesce(nullif(classification, ''), '-'),
        coalesce(nullif(education, ''), '-'),
        coalesce(nullif(age, ''), '-')
    ]) AS category
FROM video_log
