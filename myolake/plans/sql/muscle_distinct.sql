SELECT user_id, list(DISTINCT muscle_group ORDER BY muscle_group) AS unique_muscles_used
FROM emg_readings
GROUP BY user_id
