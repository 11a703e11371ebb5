SELECT user_id, list(muscle_group ORDER BY muscle_group) AS muscle_usage_count_raw, count(*) AS muscle_usage_count
FROM emg_readings
GROUP BY user_id
