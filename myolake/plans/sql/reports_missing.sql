WITH {eligible_ids}
SELECT user_id FROM all_ids
WHERE 'report_' || user_id::VARCHAR || '.json' NOT IN (SELECT object_name FROM stored_report_docs)
