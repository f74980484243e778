SELECT lookup_name, category, count(*) AS event_count, avg(whether_to_keep) AS keep_proba
FROM {{event_categories}}
WHERE whether_to_keep IN (0, 1)
GROUP BY lookup_name, category
