-- Fragment: usage sessions by the pause before each signal, and daily rows that count them.
timed AS (
    SELECT *, CASE WHEN signal_time - lag(signal_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM emg_readings
    WHERE signal_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY signal_time)
),
in_session AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY signal_time ROWS UNBOUNDED PRECEDING) AS session
    FROM timed
),
daily_usage AS (
    SELECT user_id, signal_time::DATE AS report_date, count(*) AS total_signals,
           sum(signal_duration)::DOUBLE / count(*) AS avg_duration,
           string_agg(DISTINCT muscle_group, ',' ORDER BY muscle_group) AS muscle_groups,
           count(DISTINCT session) AS session_count,
           sum(CASE WHEN signal_amplitude >= 10 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS avg_accuracy
    FROM in_session
    GROUP BY user_id, signal_time::DATE
)
