SELECT *
FROM {{traveller_spine}}
JOIN {{traveller_order_stats}} USING (userid)
JOIN {{traveller_destinations}} USING (userid)
JOIN {{traveller_comment_stats}} USING (userid)
JOIN {{traveller_trailing_counts}} USING (userid)
JOIN {{traveller_type_timing}} USING (userid)
JOIN {{traveller_type_offsets}} USING (userid)
JOIN {{traveller_type_share}} USING (userid)
JOIN {{traveller_type_recency}} USING (userid)
JOIN {{traveller_last_event_timing}} USING (userid)
JOIN {{traveller_activity_span}} USING (userid)
JOIN {{traveller_same_period_orders}} USING (userid)
JOIN {{traveller_suffix_rates}} USING (userid)
