WITH {decoded_changes},
matched AS (
    SELECT t.* FROM emg_readings t JOIN live_dim d ON d.id = t.user_id
),
stats AS (
    SELECT
        user_id,
        count(*) AS total_signals,
        sum(signal_duration)::DOUBLE / count(*) AS avg_signal_duration_sec,
        sum(signal_amplitude)::DOUBLE / count(*) AS avg_signal_amplitude,
        max(signal_frequency) AS max_frequency,
        max(signal_time) AS last_signal_time,
        list(muscle_group ORDER BY muscle_group) AS muscle_usage_count_raw,
        list(DISTINCT muscle_group ORDER BY muscle_group) AS unique_muscles_used,
        count(*) AS muscle_usage_count
    FROM matched
    GROUP BY user_id
)
SELECT
    s.user_id, d.name, d.age, d.gender, d.email, d.country,
    s.total_signals, s.avg_signal_duration_sec, s.avg_signal_amplitude, s.max_frequency, s.last_signal_time,
    s.muscle_usage_count_raw, s.unique_muscles_used, s.muscle_usage_count
FROM stats s
JOIN live_dim d ON d.id = s.user_id
