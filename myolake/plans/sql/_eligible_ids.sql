-- Fragment: report requests with the user id their header names (null when not eligible).
parsed_requests AS (
    SELECT route, regexp_replace(user_header, '^{white_space}+|{white_space}+$', '', 'g') AS header
    FROM report_requests
),
request_ids AS (
    SELECT route,
        CASE WHEN regexp_matches(header, '^[+-]?\p{Nd}+(_\p{Nd}+)*$')
             THEN TRY_CAST(replace(translate(header, '{digit_chars}', '{digit_values}'), '_', '') AS BIGINT)
        END AS user_id
    FROM parsed_requests
),
eligible AS (
    SELECT route, user_id FROM request_ids WHERE user_id IS NOT NULL AND user_id <> 0
),
all_ids AS (
    SELECT DISTINCT user_id FROM eligible
),
latest_daily AS (
    SELECT * FROM daily_usage_reports
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY report_date DESC, created_at DESC, total_signals DESC, avg_duration DESC,
                 muscle_groups DESC, session_count DESC, avg_accuracy DESC) = 1
)
