SELECT
    * EXCLUDE (events, plays),
    comment_counts + forward_counts + like_counts AS comm_forw_like_sum,
    show_counts + click_counts AS show_click_sum,
    comm_forw_like_sum + show_click_sum AS all_behave_sum,
    round_even(show_counts / nullif(plays, 0) * 1000, 0) / 1000 AS show_videonum0_per,
    round_even(show_counts / nullif(events, 0) * 1000, 0) / 1000 AS show_videonum_per,
    round_even(click_counts / nullif(plays, 0) * 1000, 0) / 1000 AS click_videonum0_per,
    round_even(click_counts / nullif(events, 0) * 1000, 0) / 1000 AS click_videonum_per,
    round_even(like_counts / nullif(plays, 0) * 1000, 0) / 1000 AS like_videonum0_per,
    round_even(like_counts / nullif(events, 0) * 1000, 0) / 1000 AS like_videonum_per,
    round_even(forward_counts / nullif(plays, 0) * 1000, 0) / 1000 AS forward_videonum0_per,
    round_even(forward_counts / nullif(events, 0) * 1000, 0) / 1000 AS forward_videonum_per,
    round_even(all_behave_sum / nullif(plays, 0) * 1000, 0) / 1000 AS all_behave_videonum0_per,
    round_even(all_behave_sum / nullif(events, 0) * 1000, 0) / 1000 AS all_behave_videonum_per
FROM (
    SELECT
        uid,
        count(*) AS events,
        count(*) FILTER (played) AS plays,
        CAST(sum(is_show) AS BIGINT) AS show_counts,
        CAST(sum(is_like) AS BIGINT) AS like_counts,
        CAST(sum(is_forward) AS BIGINT) AS forward_counts,
        CAST(sum(is_comment) AS BIGINT) AS comment_counts,
        CAST(sum(is_click) AS BIGINT) AS click_counts
    FROM {{parsed_events}}
    GROUP BY uid
)
