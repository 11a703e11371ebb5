SELECT user_id, report_date, total_signals, avg_duration, muscle_groups, session_count, avg_accuracy,
       TIMESTAMP '2024-04-01 00:00:00' AS created_at
FROM daily_usage_reports
