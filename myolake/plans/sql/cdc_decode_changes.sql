WITH {decoded_changes}
SELECT * FROM decoded
