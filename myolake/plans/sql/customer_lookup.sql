WITH {decoded_changes}, {eligible_ids}
SELECT i.user_id, coalesce(d.name, '') AS username, coalesce(d.email, '') AS email
FROM all_ids i LEFT JOIN live_dim d ON d.id = i.user_id
