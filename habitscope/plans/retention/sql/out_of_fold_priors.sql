WITH train AS (
    SELECT *, CAST(CAST('0x' || left(md5('2017:' || uid), 8) AS BIGINT) % 5 AS INTEGER) AS fold
    FROM {{event_categories}}
),
lookups AS (
    SELECT left_out AS fold, lookup_name, category, avg(whether_to_keep) AS keep_proba
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS left_out FROM train)
    WHERE whether_to_keep IN (0, 1) AND fold <> left_out
    GROUP BY left_out, lookup_name, category
),
under_fold AS (
    SELECT
        origin, uid, fold,
        avg(keep_proba) FILTER (lookup_name = 'installation_channel') AS install_keep_proba_mean,
        avg(keep_proba) FILTER (lookup_name = 'action_hour') AS action_hour_keep_proba_mean,
        avg(keep_proba) FILTER (lookup_name = 'action_day') AS action_day_keep_proba_mean,
        avg(keep_proba) FILTER (lookup_name = 'classification') AS class_keep_proba_mean,
        avg(keep_proba) FILTER (lookup_name = 'education') AS education_keep_proba_mean,
        avg(keep_proba) FILTER (lookup_name = 'age') AS age_keep_proba_mean
    FROM (
        SELECT 'train' AS origin, uid, lookup_name, category, fold FROM train
        UNION ALL
        SELECT 'test', *, unnest([0, 1, 2, 3, 4]) FROM {{test_event_categories}}
    )
    LEFT JOIN lookups USING (fold, lookup_name, category)
    GROUP BY origin, uid, fold
)
SELECT
    origin,
    uid,
    if(origin = 'train', min(fold), NULL) AS fold,
    avg(install_keep_proba_mean) AS install_keep_proba_mean,
    avg(action_hour_keep_proba_mean) AS action_hour_keep_proba_mean,
    avg(action_day_keep_proba_mean) AS action_day_keep_proba_mean,
    avg(class_keep_proba_mean) AS class_keep_proba_mean,
    avg(education_keep_proba_mean) AS education_keep_proba_mean,
    avg(age_keep_proba_mean) AS age_keep_proba_mean
FROM under_fold
GROUP BY origin, uid
