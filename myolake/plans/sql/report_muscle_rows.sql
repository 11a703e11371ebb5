WITH {eligible_ids},
pieces AS (
    SELECT user_id, string_split(muscle_groups, ',') AS parts FROM latest_daily
)
SELECT user_id, (i - 1)::INTEGER AS pos,
       regexp_replace(parts[i], '^{white_space}+|{white_space}+$', '', 'g') AS muscle
FROM pieces, unnest(generate_series(1, len(parts))) AS g(i)
