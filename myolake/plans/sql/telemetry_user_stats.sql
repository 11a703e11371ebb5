SELECT
    user_id,
    count(signal_time) AS total_signals,
    count(*) AS signal_rows,
    sum(signal_duration)::DOUBLE / count(*) AS avg_signal_duration_sec,
    sum(signal_amplitude)::DOUBLE / count(*) AS avg_signal_amplitude,
    max(signal_frequency) AS max_frequency,
    max(signal_time) AS last_signal_time
FROM emg_readings
GROUP BY user_id
