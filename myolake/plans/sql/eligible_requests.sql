WITH {eligible_ids}
SELECT route, user_id, count(*) AS requests FROM eligible GROUP BY route, user_id
