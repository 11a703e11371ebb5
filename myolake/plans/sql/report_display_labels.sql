WITH {imported_docs},
parts AS (
    SELECT object_name, last_activity, report_generated_at, average_accuracy,
        floor(total_usage_time / 3600)::BIGINT AS th, floor((total_usage_time % 3600) / 60)::BIGINT AS tm,
        floor((total_usage_time % 60) * 100 + 0.5)::BIGINT AS tc,
        floor(average_session_time / 3600)::BIGINT AS mh, floor((average_session_time % 3600) / 60)::BIGINT AS mm,
        floor((average_session_time % 60) * 100 + 0.5)::BIGINT AS mc,
        floor(average_accuracy * 1000 + 0.5)::BIGINT AS acc
    FROM imported
),
secs AS (
    SELECT *,
        (tc // 100)::VARCHAR || CASE WHEN tc % 100 = 0 THEN '' WHEN tc % 10 = 0 THEN '.' || ((tc % 100) // 10)::VARCHAR
                                    ELSE '.' || lpad((tc % 100)::VARCHAR, 2, '0') END || 's' AS ts,
        (mc // 100)::VARCHAR || CASE WHEN mc % 100 = 0 THEN '' WHEN mc % 10 = 0 THEN '.' || ((mc % 100) // 10)::VARCHAR
                                    ELSE '.' || lpad((mc % 100)::VARCHAR, 2, '0') END || 's' AS ms
    FROM parts
)
SELECT object_name,
    CASE WHEN th > 0 THEN th::VARCHAR || 'h ' || tm::VARCHAR || 'm ' || ts WHEN tm > 0 THEN tm::VARCHAR || 'm ' || ts ELSE ts END
        AS total_time_label,
    CASE WHEN mh > 0 THEN mh::VARCHAR || 'h ' || mm::VARCHAR || 'm ' || ms WHEN mm > 0 THEN mm::VARCHAR || 'm ' || ms ELSE ms END
        AS mean_time_label,
    (acc // 10)::VARCHAR || '.' || (acc % 10)::VARCHAR || '%' AS accuracy_label,
    strftime(last_activity, '%b %-d, %Y, %I:%M %p') AS last_activity_label,
    strftime(report_generated_at, '%b %-d, %Y, %I:%M %p') AS generated_label
FROM secs
