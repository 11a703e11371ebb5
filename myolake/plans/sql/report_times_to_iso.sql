WITH {imported_docs}
SELECT object_name,
    strftime(last_activity, '%Y-%m-%dT%H:%M:%S')
        || CASE WHEN strftime(last_activity, '%f') <> '000000' THEN '.' || strftime(last_activity, '%f') ELSE '' END
        AS last_activity_iso,
    strftime(report_generated_at, '%Y-%m-%dT%H:%M:%S')
        || CASE WHEN strftime(report_generated_at, '%f') <> '000000' THEN '.' || strftime(report_generated_at, '%f') ELSE '' END
        AS report_generated_at_iso
FROM imported
