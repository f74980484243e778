WITH codes AS {{category_dictionary}},
coded AS (
    SELECT e.* REPLACE (
        CAST(c0.code AS SMALLINT) AS gender,
        CAST(c1.code AS SMALLINT) AS age,
        CAST(c2.code AS SMALLINT) AS education,
        CAST(c3.code AS SMALLINT) AS installation_channel,
        CAST(c4.code AS SMALLINT) AS classification,
        CAST(c5.code AS SMALLINT) AS recommended_type
    )
    FROM {{parsed_events}} AS e
    JOIN codes AS c0
        ON c0.column_name = 'gender'
        AND c0.category IS NOT DISTINCT FROM e.gender
    JOIN codes AS c1
        ON c1.column_name = 'age'
        AND c1.category IS NOT DISTINCT FROM e.age
    JOIN codes AS c2
        ON c2.column_name = 'education'
        AND c2.category IS NOT DISTINCT FROM e.education
    JOIN codes AS c3
        ON c3.column_name = 'installation_channel'
        AND c3.category IS NOT DISTINCT FROM e.installation_channel
    JOIN codes AS c4
        ON c4.column_name = 'classification'
        AND c4.category IS NOT DISTINCT FROM e.classification
    JOIN codes AS c5
        ON c5.column_name = 'recommended_type'
        AND c5.category IS NOT DISTINCT FROM e.recommended_type
),
usual AS (
    SELECT uid, gender FROM coded GROUP BY uid, gender
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, gender) = 1
)
SELECT
    uid, usual.gender, age, education, whether_to_keep, installation_channel, vid, classification,
    tag, creator, upload_time, video_duration, is_show, is_click, recommended_type,
    video_playback_time, timestamp_of_behavior / 1000 AS timestamp_of_behavior,
    is_comment, is_like, is_forward, action_date, upload_date,
    CAST(day(action_date) AS SMALLINT) AS action_day,
    CAST(hour(action_date) AS SMALLINT) AS action_hour,
    CAST(minute(action_date) AS SMALLINT) AS action_minute,
    CAST(isodow(action_date) - 1 AS SMALLINT) AS action_week,
    CAST(day(upload_date) AS SMALLINT) AS upload_day
FROM coded JOIN usual USING (uid)
