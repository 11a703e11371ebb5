WITH {decoded_changes}, {eligible_ids}, {imported_docs},
view_ids AS (SELECT DISTINCT user_id FROM eligible WHERE route = '/reports'),
report_ids AS (
    SELECT user_id FROM view_ids
    WHERE 'report_' || user_id::VARCHAR || '.json' NOT IN (SELECT object_name FROM stored_report_docs)
),
{fresh_reports}
SELECT v.user_id AS request_user_id, m.user_id, m.username, m.email, m.total_sessions, m.total_signals,
       m.total_usage_time, m.average_session_time, m.muscle_groups, m.average_accuracy, m.last_activity,
       m.report_generated_at, m.has_data, m.message
FROM view_ids v JOIN imported m ON m.object_name = 'report_' || v.user_id::VARCHAR || '.json'
UNION ALL
SELECT user_id AS request_user_id, * FROM fresh
