SELECT uid, timestamp_of_behavior, vid, completion, one_video_play_per
FROM {{parsed_events}} JOIN {{hot_videos}} USING (vid)
WHERE whether_hot_video = 1
