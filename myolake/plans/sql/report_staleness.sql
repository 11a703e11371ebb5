WITH {imported_docs},
latest_daily AS (
    SELECT * FROM daily_usage_reports
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY report_date DESC, created_at DESC, total_signals DESC, avg_duration DESC,
                 muscle_groups DESC, session_count DESC, avg_accuracy DESC) = 1
),
newest AS (
    SELECT 'report_' || user_id::VARCHAR || '.json' AS object_name,
        report_date AS newest_report_date,
        created_at AS newest_created_at
    FROM latest_daily
)
SELECT
    i.object_name,
    i.read_last_activity AS last_activity,
    i.read_report_generated_at AS report_generated_at,
    n.newest_report_date,
    n.newest_created_at,
    (n.newest_report_date - i.read_last_activity::DATE)::INTEGER AS days_behind,
    n.newest_report_date IS NOT NULL AND (
        coalesce(n.newest_report_date > i.read_last_activity::DATE, true)
        OR i.read_report_generated_at IS NULL
        OR coalesce(n.newest_created_at > i.read_report_generated_at, false)) AS stale
FROM doc_read i
LEFT JOIN newest n ON n.object_name = i.object_name
