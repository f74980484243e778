SELECT
    uid,
    avg(keep_proba) FILTER (lookup_name = 'installation_channel') AS install_keep_proba_mean,
    avg(keep_proba) FILTER (lookup_name = 'action_hour') AS action_hour_keep_proba_mean,
    avg(keep_proba) FILTER (lookup_name = 'action_day') AS action_day_keep_proba_mean,
    avg(keep_proba) FILTER (lookup_name = 'classification') AS class_keep_proba_mean,
    avg(keep_proba) FILTER (lookup_name = 'education') AS education_keep_proba_mean,
    avg(keep_proba) FILTER (lookup_name = 'age') AS age_keep_proba_mean
FROM {{event_categories}}
LEFT JOIN (SELECT * FROM keep_priors WHERE NOT isnan(keep_proba)) USING (lookup_name, category)
GROUP BY uid
