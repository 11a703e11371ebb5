WITH {decoded_changes}, {daily_usage},
latest_daily AS (SELECT * FROM daily_usage QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY report_date DESC) = 1),
report_ids AS (SELECT id AS user_id FROM live_dim WHERE id IN (SELECT user_id FROM latest_daily)),
{fresh_reports}
SELECT * FROM fresh
