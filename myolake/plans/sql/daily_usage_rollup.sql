SELECT user_id, signal_time::DATE AS report_date, count(*) AS total_signals,
       sum(signal_duration)::DOUBLE / count(*) AS avg_duration,
       string_agg(DISTINCT muscle_group, ',' ORDER BY muscle_group) AS muscle_groups,
       count(DISTINCT hour(signal_time)) AS session_count,
       sum(CASE WHEN signal_amplitude >= 10 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS avg_accuracy,
       TIMESTAMP '2024-04-01 00:00:00' AS created_at
FROM emg_readings
WHERE signal_time IS NOT NULL
GROUP BY user_id, signal_time::DATE
