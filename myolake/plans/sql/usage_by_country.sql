WITH {decoded_changes}, {customer_history},
placed AS (
    SELECT date_trunc('month', t.signal_time)::DATE AS month,
           lower(regexp_replace(h.country, '^{white_space}+|{white_space}+$', '', 'g')) AS country,
           t.prosthesis_type, t.user_id
    FROM emg_readings t
    JOIN history h ON h.id = t.user_id
        AND (t.signal_time >= h.valid_from OR (h.version = 1))
        AND (t.signal_time < h.valid_to OR h.valid_to IS NULL)
    WHERE h.is_deleted = 0 AND t.signal_time IS NOT NULL
)
SELECT month, country, prosthesis_type, count(DISTINCT user_id) AS patients, count(*) AS signals
FROM placed
GROUP BY CUBE (month, country, prosthesis_type)
