SELECT object_name, TRY_CAST(regexp_extract(object_name, '^report_(.*)\.json$', 1) AS BIGINT) AS user_id,
       'http://localhost:8888/' || bucket || '/' || object_name AS url
FROM stored_report_docs
