WITH {decoded_changes}, {eligible_ids}, {imported_docs},
report_ids AS (
    SELECT TRY_CAST(regexp_extract(object_name, '^report_(-?[1-9][0-9]*)\.json$', 1) AS BIGINT) AS user_id
    FROM doc_json
    WHERE j IS NULL AND TRY_CAST(regexp_extract(object_name, '^report_(-?[1-9][0-9]*)\.json$', 1) AS BIGINT) IS NOT NULL
),
{fresh_reports}
SELECT *, false AS repaired FROM imported
UNION ALL
SELECT 'report_' || user_id || '.json', *, true FROM fresh WHERE has_data
