WITH {daily_usage}
SELECT user_id, min(signal_time) AS session_start, max(signal_time) AS session_end, count(*) AS signals
FROM in_session
GROUP BY user_id, session
