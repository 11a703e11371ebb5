WITH counts AS (
    SELECT user_id, muscle_group, count(*) AS n FROM emg_readings GROUP BY user_id, muscle_group
)
SELECT
    user_id,
    '{' || string_agg(to_json(muscle_group)::VARCHAR || ':' || n::VARCHAR, ',' ORDER BY muscle_group) || '}'
        AS muscle_usage_count,
    sum(n)::BIGINT AS signal_rows,
    count(*) AS distinct_muscles
FROM counts
GROUP BY user_id
