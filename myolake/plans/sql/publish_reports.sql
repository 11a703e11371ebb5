WITH {decoded_changes}, {eligible_ids},
publish_ids AS (SELECT DISTINCT user_id FROM eligible WHERE route = '/reports/generate'),
report_ids AS (
    SELECT user_id FROM publish_ids
    WHERE 'report_' || user_id::VARCHAR || '.json' NOT IN (SELECT object_name FROM stored_report_docs)
),
{fresh_reports}
SELECT user_id, 'linked' AS status, 'http://localhost:8888/reports/report_' || user_id::VARCHAR || '.json' AS url
FROM publish_ids
WHERE 'report_' || user_id::VARCHAR || '.json' IN (SELECT object_name FROM stored_report_docs)
UNION ALL
SELECT user_id,
       CASE WHEN has_data THEN 'stored' ELSE 'no_data' END,
       CASE WHEN has_data THEN 'http://localhost:8888/reports/report_' || user_id::VARCHAR || '.json' END
FROM fresh
