WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', signal_time)::DATE AS week
    FROM emg_readings
    WHERE signal_time IS NOT NULL AND user_id <> 0
),
users AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM users GROUP BY cohort_week),
calendar AS (
    SELECT cohort_week, cohort_users, i::INTEGER AS weeks_since
    FROM cohorts, unnest(generate_series(0, (((SELECT max(week) FROM weeks) - cohort_week) // 7)::BIGINT)) AS g(i)
)
SELECT c.cohort_week, c.weeks_since, c.cohort_users, count(w.user_id) AS active_users, count(w.user_id) / c.cohort_users AS retention
FROM calendar c
LEFT JOIN (SELECT * FROM weeks JOIN users USING (user_id)) w
    ON w.cohort_week = c.cohort_week AND w.week = c.cohort_week + 7 * c.weeks_since
GROUP BY c.cohort_week, c.weeks_since, c.cohort_users
