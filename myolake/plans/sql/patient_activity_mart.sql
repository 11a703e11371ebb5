WITH counts AS (
    SELECT user_id, muscle_group, count(*) AS n FROM emg_readings GROUP BY user_id, muscle_group
),
histogram AS (
    SELECT user_id,
        '{' || string_agg(to_json(muscle_group)::VARCHAR || ':' || n::VARCHAR, ',' ORDER BY muscle_group) || '}' AS h
    FROM counts
    GROUP BY user_id
),
stats AS (
    SELECT
        user_id,
        count(signal_time) AS total_signals,
        sum(signal_duration)::DOUBLE / count(*) AS avg_duration,
        sum(signal_amplitude)::DOUBLE / count(*) AS avg_amplitude,
        max(signal_frequency) AS max_frequency,
        max(signal_time) AS last_signal_time
    FROM emg_readings
    GROUP BY user_id
)
SELECT
    c.id AS user_id,
    coalesce(c.name, '') AS name,
    coalesce(trunc(c.age)::INTEGER, 0) AS age,
    coalesce(c.gender, '') AS gender,
    coalesce(c.email, '') AS email,
    coalesce(c.country, '') AS country,
    coalesce(s.total_signals, 0)::INTEGER AS total_signals,
    coalesce(s.avg_duration, 0.0)::FLOAT AS avg_signal_duration_sec,
    coalesce(s.avg_amplitude, 0.0)::FLOAT AS avg_signal_amplitude,
    coalesce(s.max_frequency, 0)::INTEGER AS max_frequency,
    s.last_signal_time,
    coalesce(h.h, '{"unknown":0}') AS muscle_usage_count
FROM crm_customers c
LEFT JOIN stats s ON s.user_id = c.id
LEFT JOIN histogram h ON h.user_id = c.id
