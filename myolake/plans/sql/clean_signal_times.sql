WITH t AS (
    SELECT line_id,
        regexp_extract(regexp_replace(signal_time, '^{white_space}+|{white_space}+$', '', 'g'), '{signal_time}',
                       ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS p
    FROM emg_feed_text
)
SELECT line_id,
    CASE WHEN p.y <> '' AND TRY_CAST(p.s AS INTEGER) < 60 THEN
        TRY_CAST(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s || '.' || rpad(p.f, 6, '0') AS TIMESTAMP)
    END AS signal_time
FROM t
