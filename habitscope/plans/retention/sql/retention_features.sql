SELECT *
FROM {{viewer_spine}}
JOIN {{viewer_time_deltas}} USING (uid)
JOIN {{viewer_completion}} USING (uid)
JOIN {{viewer_engagement}} USING (uid)
JOIN {{viewer_watch_time}} USING (uid)
JOIN {{viewer_breadth}} USING (uid)
JOIN {{viewer_priors}} USING (uid)
JOIN {{viewer_band_engagement}} USING (uid)
JOIN {{viewer_tag_diversity}} USING (uid)
JOIN {{viewer_active_hours}} USING (uid)
JOIN {{viewer_recency}} USING (uid)
JOIN {{viewer_gaps}} USING (uid)
JOIN {{viewer_recommendation_mix}} USING (uid)
JOIN {{viewer_hot_item_affinity}} USING (uid)
JOIN {{viewer_content_age}} USING (uid)
JOIN {{viewer_cohort_means}} USING (uid)
