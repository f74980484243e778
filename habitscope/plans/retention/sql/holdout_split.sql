SELECT
    uid,
    if(
        CAST('0x' || left(md5('2018:' || uid), 8) AS BIGINT) < 0.2 * 4294967296,
        'validation', 'train'
    ) AS split_name,
    whether_to_keep
FROM {{viewer_spine}}
WHERE whether_to_keep IN (0, 1)
