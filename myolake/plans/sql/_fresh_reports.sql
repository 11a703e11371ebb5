-- Fragment: a fresh report for every id of ``report_ids``.
fresh AS (
    SELECT
        i.user_id,
        coalesce(d.name, '') AS username,
        coalesce(d.email, '') AS email,
        coalesce(l.session_count, 0) AS total_sessions,
        coalesce(l.total_signals, 0) AS total_signals,
        coalesce(l.avg_duration * l.session_count::DOUBLE, 0.0) AS total_usage_time,
        coalesce(l.avg_duration, 0.0) AS average_session_time,
        coalesce(l.muscle_groups, '') AS muscle_groups,
        coalesce(l.avg_accuracy, 0.0) AS average_accuracy,
        coalesce(l.report_date::TIMESTAMP, TIMESTAMP '2024-04-01 00:00:00') AS last_activity,
        TIMESTAMP '2024-04-01 00:00:00' AS report_generated_at,
        l.user_id IS NOT NULL AS has_data,
        CASE WHEN l.user_id IS NULL THEN 'No report data yet' END AS message
    FROM report_ids i
    LEFT JOIN live_dim d ON d.id = i.user_id
    LEFT JOIN latest_daily l ON l.user_id = i.user_id
)
