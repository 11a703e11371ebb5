WITH timed AS (
    SELECT *, epoch_us(signal_time) - min(epoch_us(signal_time)) OVER (PARTITION BY user_id, prosthesis_type, muscle_group) AS since
    FROM emg_readings
    WHERE signal_time IS NOT NULL
)
SELECT user_id, prosthesis_type, muscle_group, count(*) AS signals,
       min(signal_time) AS first_signal_time, max(signal_time) AS last_signal_time,
       sum(signal_amplitude)::DOUBLE / count(*) AS mean_amplitude,
       round(regr_slope(signal_amplitude::DOUBLE, since / 86400e6), 6) + 0.0 AS change_per_day
FROM timed
GROUP BY user_id, prosthesis_type, muscle_group
HAVING min(signal_time) < max(signal_time)
