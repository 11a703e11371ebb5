-- Fragment: stored report documents read by the reader's rules.
doc_json AS (
    SELECT object_name, bucket, body, CASE WHEN json_type(try(body::JSON)) = 'OBJECT' THEN try(body::JSON) END AS j
    FROM stored_report_docs
),
doc_times AS (
    SELECT *,
        regexp_extract(trim(j->>'last_activity'), '{report_time}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS la,
        regexp_extract(trim(j->>'report_generated_at'), '{report_time}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS ga
    FROM doc_json
    WHERE j IS NOT NULL
),
doc_read AS (
    SELECT *,
        CASE WHEN la.y <> '' AND coalesce(TRY_CAST(nullif(la.s, '') AS INTEGER), 0) < 60 THEN TRY_CAST(
            la.y || '-' || la.mo || '-' || la.d || ' ' || coalesce(nullif(la.h, ''), '00') || ':' || coalesce(nullif(la.mi, ''), '00')
            || ':' || coalesce(nullif(la.s, ''), '00') || '.' || rpad(left(la.f, 6), 6, '0') AS TIMESTAMP) END AS read_last_activity,
        CASE WHEN ga.y <> '' AND coalesce(TRY_CAST(nullif(ga.s, '') AS INTEGER), 0) < 60 THEN TRY_CAST(
            ga.y || '-' || ga.mo || '-' || ga.d || ' ' || coalesce(nullif(ga.h, ''), '00') || ':' || coalesce(nullif(ga.mi, ''), '00')
            || ':' || coalesce(nullif(ga.s, ''), '00') || '.' || rpad(left(ga.f, 6), 6, '0') AS TIMESTAMP) END AS read_report_generated_at
    FROM doc_times
),
imported AS (
    SELECT
        object_name,
        coalesce(CASE WHEN json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'user_id' AS BIGINT) END, 0) AS user_id,
        coalesce(j->>'username', '') AS username,
        coalesce(j->>'email', '') AS email,
        coalesce(CASE WHEN json_type(j, '$.total_sessions') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'total_sessions' AS BIGINT) END, 0) AS total_sessions,
        coalesce(CASE WHEN json_type(j, '$.total_signals') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'total_signals' AS BIGINT) END, 0) AS total_signals,
        coalesce(CASE WHEN json_type(j, '$.total_usage_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'total_usage_time')::DOUBLE END, 0.0) AS total_usage_time,
        coalesce(CASE WHEN json_type(j, '$.average_session_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'average_session_time')::DOUBLE END, 0.0) AS average_session_time,
        coalesce(j->>'muscle_groups', '') AS muscle_groups,
        coalesce(CASE WHEN json_type(j, '$.average_accuracy') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'average_accuracy')::DOUBLE END, 0.0) AS average_accuracy,
        coalesce(read_last_activity, TIMESTAMP '2024-04-01 00:00:00') AS last_activity,
        coalesce(read_report_generated_at, TIMESTAMP '2024-04-01 00:00:00') AS report_generated_at,
        coalesce(CASE WHEN json_type(j, '$.has_data') = 'BOOLEAN' THEN (j->>'has_data')::BOOLEAN END, false) AS has_data,
        j->>'message' AS message
    FROM doc_read
)
