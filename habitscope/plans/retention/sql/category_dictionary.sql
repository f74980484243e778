WITH events AS {{parsed_events}},
seen AS (
    SELECT 'gender' AS column_name, gender AS category FROM events
    UNION ALL SELECT 'age', age FROM events
    UNION ALL SELECT 'education', education FROM events
    UNION ALL SELECT 'installation_channel', installation_channel FROM events
    UNION ALL SELECT 'classification', classification FROM events
    UNION ALL SELECT 'recommended_type', recommended_type FROM events
),
counted AS (
    SELECT column_name, category, count(*) AS event_count
    FROM seen WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, count(seen.column_name) - count(category)
    FROM (
        VALUES ('gender'), ('age'), ('education'),
            ('installation_channel'), ('classification'), ('recommended_type')
    ) AS listed (column_name)
    LEFT JOIN seen USING (column_name)
    GROUP BY column_name
)
SELECT
    column_name,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1 AS INTEGER)
        AS code,
    category,
    event_count
FROM counted
