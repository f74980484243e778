SELECT uid, avg(age_bin) AS action_upload_time_delta_imp_mean
FROM video_log JOIN {{video_age_bins}} USING (vid)
GROUP BY uid
