WITH {decoded_changes}, {eligible_ids},
report_ids AS (SELECT user_id FROM all_ids),
{fresh_reports}
SELECT * FROM fresh
