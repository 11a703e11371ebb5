WITH {decoded_changes}
SELECT * FROM latest_dim
