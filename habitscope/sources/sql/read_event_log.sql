SELECT *
FROM (
    SELECT
        try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS uid,
        nullif(f[2], '') AS gender,
        nullif(f[3], '') AS age,
        nullif(f[4], '') AS education,
        nullif(f[5], '') AS territory_code,
        nullif(f[6], '') AS whether_to_keep,
        nullif(f[7], '') AS installation_channel,
        try_cast(regexp_extract(f[8], '^-?[0-9]+$') AS BIGINT) AS vid,
        nullif(f[9], '') AS classification,
        nullif(f[10], '') AS tag,
        nullif(f[11], '') AS creator,
        try_cast(regexp_extract(f[12], '^-?[0-9]+$') AS BIGINT) AS upload_time,
        nullif(f[13], '') AS video_duration,
        nullif(f[14], '') AS is_show,
        nullif(f[15], '') AS is_click,
        nullif(f[16], '') AS recommended_type,
        nullif(f[17], '') AS video_playback_time,
        try_cast(regexp_extract(f[18], '^-?[0-9]+$') AS BIGINT) AS timestamp_of_behavior,
        nullif(f[19], '') AS is_comment,
        nullif(f[20], '') AS is_like,
        nullif(f[21], '') AS is_forward
    FROM (SELECT string_split(line, chr(9)) AS f FROM video_log_lines)
    WHERE len(f) = 21
)
WHERE uid IS NOT NULL AND vid IS NOT NULL AND timestamp_of_behavior IS NOT NULL
