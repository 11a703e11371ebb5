WITH {decoded_changes}
SELECT * FROM live_dim
