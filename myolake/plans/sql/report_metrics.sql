SELECT user_id, session_count AS total_sessions, total_signals, avg_duration * session_count::DOUBLE AS total_usage_time,
       avg_duration AS average_session_time, muscle_groups, avg_accuracy AS average_accuracy,
       report_date::TIMESTAMP AS last_activity, created_at
FROM daily_usage_reports
