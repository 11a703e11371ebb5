WITH t AS (
    SELECT line_id, prosthesis_type, muscle_group,
        regexp_replace(user_id, '^{white_space}+|{white_space}+$', '', 'g') AS uid,
        regexp_replace(signal_frequency, '^{white_space}+|{white_space}+$', '', 'g') AS freq,
        regexp_replace(signal_duration, '^{white_space}+|{white_space}+$', '', 'g') AS dur,
        regexp_replace(signal_amplitude, '^{white_space}+|{white_space}+$', '', 'g') AS amp,
        regexp_extract(regexp_replace(signal_time, '^{white_space}+|{white_space}+$', '', 'g'), '{signal_time}',
                       ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS p
    FROM emg_feed_text
),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(freq, '^\+?[0-9]+$') THEN TRY_CAST(ltrim(freq, '+') AS DECIMAL(38, 0)) END AS f,
        CASE WHEN regexp_matches(dur, '^\+?[0-9]+$') THEN TRY_CAST(ltrim(dur, '+') AS DECIMAL(38, 0)) END AS du,
        CASE WHEN regexp_matches(amp, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN round(TRY_CAST(amp AS DECIMAL(38, 18)), 2) END AS a
    FROM t
)
SELECT line_id,
    CASE WHEN regexp_matches(uid, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN coalesce(TRY_CAST(trunc(TRY_CAST(uid AS DECIMAL(38, 10))) AS BIGINT), 0) ELSE 0 END AS user_id,
    coalesce(prosthesis_type, '') AS prosthesis_type,
    coalesce(muscle_group, '') AS muscle_group,
    CASE WHEN f <= 4294967295 THEN f::BIGINT END AS signal_frequency,
    CASE WHEN du <= 4294967295 THEN du::BIGINT END AS signal_duration,
    CASE WHEN abs(a) < 1000 THEN a::DECIMAL(5, 2) END AS signal_amplitude,
    CASE WHEN p.y <> '' AND TRY_CAST(p.s AS INTEGER) < 60 THEN
        TRY_CAST(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s AS TIMESTAMP)
    END AS signal_time
FROM typed
