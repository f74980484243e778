SELECT *
FROM (SELECT uid, vid, unnest(string_split(tag, '$')) AS tag FROM {{parsed_events}})
WHERE tag <> ''
