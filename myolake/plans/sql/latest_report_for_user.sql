WITH {eligible_ids}
SELECT * FROM latest_daily WHERE user_id = 1
