SELECT
    uid,
    whether_to_keep,
    CAST(CAST('0x' || left(md5('2017:' || uid), 8) AS BIGINT) % 5 AS INTEGER) AS shuffled_fold,
    CAST(ntile(5) OVER (ORDER BY uid) - 1 AS INTEGER) AS contiguous_fold,
    CAST(
        ntile(3) OVER (PARTITION BY whether_to_keep ORDER BY left(md5('2018:' || uid), 8), uid) - 1
        AS INTEGER
    ) AS stratified_fold
FROM {{viewer_spine}}
WHERE whether_to_keep IN (0, 1)
