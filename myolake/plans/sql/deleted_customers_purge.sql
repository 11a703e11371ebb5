WITH {decoded_changes},
gone AS (SELECT id AS user_id FROM latest_dim WHERE is_deleted = 1),
uploaded AS (
    SELECT TRY_CAST(trunc(TRY_CAST(uid AS DECIMAL(38, 10))) AS BIGINT) AS user_id
    FROM (SELECT regexp_replace(user_id, '^{white_space}+|{white_space}+$', '', 'g') AS uid FROM emg_feed_text)
    WHERE regexp_matches(uid, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
)
SELECT user_id,
       (SELECT count(*) FROM emg_readings r WHERE r.user_id = g.user_id) AS telemetry_rows,
       (SELECT count(*) FROM uploaded u WHERE u.user_id = g.user_id) AS feed_lines,
       (SELECT count(*) FROM daily_usage_reports d WHERE d.user_id = g.user_id) AS daily_rows,
       (SELECT count(*) FROM stored_report_docs s WHERE s.object_name = 'report_' || g.user_id || '.json') AS stored_reports
FROM gone g
