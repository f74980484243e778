SELECT
    uid,
    coalesce(
        string_agg(array_to_string(tags, ' '), ' ' ORDER BY timestamp_of_behavior, vid, tag)
            FILTER (len(tags) > 0),
        ''
    ) AS tag_document,
    CAST(coalesce(sum(len(tags)), 0) AS BIGINT) AS tag_count
FROM (SELECT *, regexp_extract_all(tag, '[^$]+') AS tags FROM {{parsed_events}})
GROUP BY uid
