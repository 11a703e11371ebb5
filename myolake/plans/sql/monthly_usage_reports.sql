WITH days AS (
    SELECT *
    FROM daily_usage_reports
    QUALIFY row_number() OVER (
        PARTITION BY user_id, report_date
        ORDER BY created_at DESC, total_signals DESC, avg_duration DESC, muscle_groups DESC, session_count DESC, avg_accuracy DESC
    ) = 1
),
pieces AS (
    SELECT DISTINCT user_id, date_trunc('month', report_date)::DATE AS month,
           regexp_replace(piece, '^{white_space}+|{white_space}+$', '', 'g') AS muscle
    FROM (SELECT user_id, report_date, unnest(string_split(muscle_groups, ',')) AS piece FROM days)
),
muscles AS (
    SELECT user_id, month, string_agg(muscle, ',' ORDER BY muscle) AS muscle_groups
    FROM pieces
    WHERE muscle <> ''
    GROUP BY user_id, month
),
months AS (
    SELECT user_id, date_trunc('month', report_date)::DATE AS month, count(*) AS days,
           sum(session_count)::BIGINT AS total_sessions, sum(total_signals)::BIGINT AS total_signals,
           sum(avg_duration * session_count) AS total_usage_time, avg(avg_accuracy) AS average_accuracy
    FROM days
    GROUP BY ALL
)
SELECT user_id, month, days, total_sessions, total_signals, total_usage_time,
       CASE WHEN total_sessions = 0 THEN 0.0::DOUBLE ELSE total_usage_time / total_sessions END AS average_session_time,
       average_accuracy, coalesce(muscle_groups, '') AS muscle_groups
FROM months LEFT JOIN muscles USING (user_id, month)
