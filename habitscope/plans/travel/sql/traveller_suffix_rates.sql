WITH runs AS (
    SELECT
        userid, n, next_type,
        list_slice(recent, greatest(len(recent) - n + 1, 1), len(recent)) AS run
    FROM (
        SELECT *, unnest(range(1, 9)) AS n
        FROM (
            SELECT
                userid,
                list(action_type) OVER (numbered ROWS 7 PRECEDING) AS recent,
                lead(action_type) OVER numbered AS next_type
            FROM {{action_timeline}}
            WINDOW numbered AS (PARTITION BY userid ORDER BY seq_no)
        )
    )
),
rates AS (
    SELECT run, count(*) FILTER (next_type = 8) / count(*) AS rate
    FROM runs
    WHERE len(run) = n
    GROUP BY run
),
endings AS (SELECT userid, n, rate FROM runs JOIN rates USING (run) WHERE next_type IS NULL)
SELECT
    userid,
    coalesce(max(rate) FILTER (n = 1), 0) AS last_1_search_rt,
    coalesce(max(rate) FILTER (n = 2), 0) AS last_2_search_rt,
    coalesce(max(rate) FILTER (n = 3), 0) AS last_3_search_rt,
    coalesce(max(rate) FILTER (n = 4), 0) AS last_4_search_rt,
    coalesce(max(rate) FILTER (n = 5), 0) AS last_5_search_rt,
    coalesce(max(rate) FILTER (n = 6), 0) AS last_6_search_rt,
    coalesce(max(rate) FILTER (n = 7), 0) AS last_7_search_rt,
    coalesce(max(rate) FILTER (n = 8), 0) AS last_8_search_rt
FROM order_future LEFT JOIN endings USING (userid)
GROUP BY userid
