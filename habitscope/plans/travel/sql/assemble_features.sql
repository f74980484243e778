SELECT
    userid,
    feature_index,
    origin,
    'ext_' || (feature_index + 1) AS feature_name,
    coalesce(x, avg(x) FILTER (origin = 'train') OVER (PARTITION BY feature_index), 0)
        AS feature_value,
    x IS NULL AS was_filled
FROM (
    SELECT
        userid,
        origin,
        unnest([0, 1, 2, 3]) AS feature_index,
        nullif(unnest([ext_1, ext_2, ext_3, ext_4]), 'NaN'::DOUBLE) AS x
    FROM external_features
)
