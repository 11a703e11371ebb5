WITH {eligible_ids}
SELECT * FROM latest_daily
