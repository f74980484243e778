SELECT
    uid,
    class_emb_0,
    count(x) AS video_playback_time_uid_count,
    count(DISTINCT x) AS video_playback_time_uid_nunique,
    coalesce(avg(x), 0) AS video_playback_time_uid_mean,
    coalesce(stddev_samp(x), 0) AS video_playback_time_uid_std,
    coalesce(var_samp(x), 0) AS video_playback_time_uid_var,
    coalesce(max(x), 0) AS video_playback_time_uid_max,
    coalesce(min(x), 0) AS video_playback_time_uid_min,
    coalesce(sum(x), 0) AS video_playback_time_uid_sum,
    coalesce(quantile_cont(x, 0.5), 0) AS video_playback_time_uid_median,
    coalesce(quantile_cont(x, 0.75), 0) AS video_playback_time_uid_quantile,
    coalesce(if(min(x) < max(x), round(skewness(x), 9), 0), 0) AS video_playback_time_uid_skew
FROM {{known_embeddings}}
LEFT JOIN (SELECT uid, video_playback_time AS x FROM {{parsed_events}}) USING (uid)
GROUP BY uid, class_emb_0
