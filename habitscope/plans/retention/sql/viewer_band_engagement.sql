SELECT
    uid,
    show_30m_count,
    round_even(show_30m_count / nullif(events_30m, 0) * 1000, 0) / 1000 AS show_30m_count_per,
    show_30_count,
    round_even(show_30_count / nullif(events_30, 0) * 1000, 0) / 1000 AS show_30_count_per,
    show_50_count,
    round_even(show_50_count / nullif(events_50, 0) * 1000, 0) / 1000 AS show_50_count_per,
    show_70_count,
    round_even(show_70_count / nullif(events_70, 0) * 1000, 0) / 1000 AS show_70_count_per,
    click_30m_count,
    round_even(click_30m_count / nullif(events_30m, 0) * 1000, 0) / 1000 AS click_30m_count_per,
    click_30_count,
    round_even(click_30_count / nullif(events_30, 0) * 1000, 0) / 1000 AS click_30_count_per,
    click_50_count,
    round_even(click_50_count / nullif(events_50, 0) * 1000, 0) / 1000 AS click_50_count_per,
    click_70_count,
    round_even(click_70_count / nullif(events_70, 0) * 1000, 0) / 1000 AS click_70_count_per,
    like_30m_count,
    round_even(like_30m_count / nullif(events_30m, 0) * 1000, 0) / 1000 AS like_30m_count_per,
    like_30_count,
    round_even(like_30_count / nullif(events_30, 0) * 1000, 0) / 1000 AS like_30_count_per,
    like_50_count,
    round_even(like_50_count / nullif(events_50, 0) * 1000, 0) / 1000 AS like_50_count_per,
    like_70_count,
    round_even(like_70_count / nullif(events_70, 0) * 1000, 0) / 1000 AS like_70_count_per,
    comment_30m_count,
    round_even(comment_30m_count / nullif(events_30m, 0) * 1000, 0) / 1000
        AS comment_30m_count_per,
    comment_30_count,
    round_even(comment_30_count / nullif(events_30, 0) * 1000, 0) / 1000 AS comment_30_count_per,
    comment_50_count,
    round_even(comment_50_count / nullif(events_50, 0) * 1000, 0) / 1000 AS comment_50_count_per,
    comment_70_count,
    round_even(comment_70_count / nullif(events_70, 0) * 1000, 0) / 1000 AS comment_70_count_per,
    forward_30m_count,
    round_even(forward_30m_count / nullif(events_30m, 0) * 1000, 0) / 1000
        AS forward_30m_count_per,
    forward_30_count,
    round_even(forward_30_count / nullif(events_30, 0) * 1000, 0) / 1000 AS forward_30_count_per,
    forward_50_count,
    round_even(forward_50_count / nullif(events_50, 0) * 1000, 0) / 1000 AS forward_50_count_per,
    forward_70_count,
    round_even(forward_70_count / nullif(events_70, 0) * 1000, 0) / 1000 AS forward_70_count_per,
    show_30m_count + click_30m_count + like_30m_count + comment_30m_count + forward_30m_count
        AS all_behave_sum_30m,
    round_even(all_behave_sum_30m / nullif(events_30m, 0) * 1000, 0) / 1000
        AS all_behave_sum_30m_per,
    show_30_count + click_30_count + like_30_count + comment_30_count + forward_30_count
        AS all_behave_sum_30,
    round_even(all_behave_sum_30 / nullif(events_30, 0) * 1000, 0) / 1000
        AS all_behave_sum_30_per,
    show_50_count + click_50_count + like_50_count + comment_50_count + forward_50_count
        AS all_behave_sum_50,
    round_even(all_behave_sum_50 / nullif(events_50, 0) * 1000, 0) / 1000
        AS all_behave_sum_50_per,
    show_70_count + click_70_count + like_70_count + comment_70_count + forward_70_count
        AS all_behave_sum_70,
    round_even(all_behave_sum_70 / nullif(events_70, 0) * 1000, 0) / 1000
        AS all_behave_sum_70_per
FROM (
    SELECT
        uid,
        count(*) FILTER (completion <= 0.3) AS events_30m,
        count(*) FILTER (completion > 0.3) AS events_30,
        count(*) FILTER (completion > 0.5) AS events_50,
        count(*) FILTER (completion > 0.7) AS events_70,
        CAST(sum(is_show) FILTER (completion <= 0.3) AS BIGINT) AS show_30m_count,
        CAST(sum(is_show) FILTER (completion > 0.3) AS BIGINT) AS show_30_count,
        CAST(sum(is_show) FILTER (completion > 0.5) AS BIGINT) AS show_50_count,
        CAST(sum(is_show) FILTER (completion > 0.7) AS BIGINT) AS show_70_count,
        CAST(sum(is_click) FILTER (completion <= 0.3) AS BIGINT) AS click_30m_count,
        CAST(sum(is_click) FILTER (completion > 0.3) AS BIGINT) AS click_30_count,
        CAST(sum(is_click) FILTER (completion > 0.5) AS BIGINT) AS click_50_count,
        CAST(sum(is_click) FILTER (completion > 0.7) AS BIGINT) AS click_70_count,
        CAST(sum(is_like) FILTER (completion <= 0.3) AS BIGINT) AS like_30m_count,
        CAST(sum(is_like) FILTER (completion > 0.3) AS BIGINT) AS like_30_count,
        CAST(sum(is_like) FILTER (completion > 0.5) AS BIGINT) AS like_50_count,
        CAST(sum(is_like) FILTER (completion > 0.7) AS BIGINT) AS like_70_count,
        CAST(sum(is_comment) FILTER (completion <= 0.3) AS BIGINT) AS comment_30m_count,
        CAST(sum(is_comment) FILTER (completion > 0.3) AS BIGINT) AS comment_30_count,
        CAST(sum(is_comment) FILTER (completion > 0.5) AS BIGINT) AS comment_50_count,
        CAST(sum(is_comment) FILTER (completion > 0.7) AS BIGINT) AS comment_70_count,
        CAST(sum(is_forward) FILTER (completion <= 0.3) AS BIGINT) AS forward_30m_count,
        CAST(sum(is_forward) FILTER (completion > 0.3) AS BIGINT) AS forward_30_count,
        CAST(sum(is_forward) FILTER (completion > 0.5) AS BIGINT) AS forward_50_count,
        CAST(sum(is_forward) FILTER (completion > 0.7) AS BIGINT) AS forward_70_count
    FROM {{parsed_events}}
    GROUP BY uid
)
