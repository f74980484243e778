SELECT
    uid,
    count(*) AS video_nums_0,
    nullif(count(*) FILTER (played), 0) AS video_nums,
    nullif(count(DISTINCT creator), 0) AS creator_nums_0,
    nullif(count(DISTINCT creator) FILTER (played), 0) AS creator_nums,
    count(DISTINCT coalesce(classification, '-')) AS class_nums_0,
    nullif(count(DISTINCT coalesce(classification, '-')) FILTER (played), 0) AS class_nums,
    count(DISTINCT coalesce(installation_channel, '-')) AS install_nums
FROM {{parsed_events}}
GROUP BY uid
