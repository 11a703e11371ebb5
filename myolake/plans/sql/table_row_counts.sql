WITH {decoded_changes}
SELECT 'dim_customers' AS table_name, count(*) AS rows, NULL::VARCHAR AS error FROM latest_dim
UNION ALL
SELECT 'daily_usage_reports', count(*), NULL FROM daily_usage_reports
