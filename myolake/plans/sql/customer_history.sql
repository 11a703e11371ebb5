WITH {decoded_changes}, {customer_history}
SELECT * FROM history
