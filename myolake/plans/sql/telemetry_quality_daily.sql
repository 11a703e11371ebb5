WITH copies AS (
    SELECT user_id, prosthesis_type, muscle_group, signal_frequency, signal_duration, signal_amplitude, signal_time,
           count(*) AS n
    FROM emg_readings
    GROUP BY ALL
)
SELECT signal_time::DATE AS report_date,
       sum(n)::BIGINT AS rows,
       sum(CASE WHEN signal_time IS NULL THEN n ELSE 0 END)::BIGINT AS rows_without_time,
       sum(CASE WHEN c.id IS NULL THEN n ELSE 0 END)::BIGINT AS unknown_user_rows,
       sum(CASE WHEN user_id = 0 THEN n ELSE 0 END)::BIGINT AS zero_user_rows,
       sum(n - 1)::BIGINT AS extra_copies
FROM copies LEFT JOIN (SELECT DISTINCT id FROM crm_customers) c ON c.id = copies.user_id
GROUP BY signal_time::DATE
