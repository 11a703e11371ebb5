-- Fragment: every deduplicated customer-topic message with its decoded image, age and reason.
customer_msgs AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, msg_ts, value
    FROM crm_cdc_messages
    WHERE topic = 'dbz.public.customers'
),
msg_json AS (
    SELECT *, CASE WHEN json_type(try(value::JSON)) = 'OBJECT' THEN try(value::JSON) END AS j
    FROM customer_msgs
),
msg_image AS (
    SELECT *,
        coalesce(json_exists(j, '$.before') OR json_exists(j, '$.after'), false) AS is_envelope,
        coalesce(j->>'op' = 'd', false) AS envelope_delete
    FROM msg_json
),
msg_fields AS (
    SELECT *,
        CASE WHEN NOT is_envelope THEN j WHEN envelope_delete THEN j->'before' ELSE j->'after' END AS img
    FROM msg_image
),
msg_age AS (
    SELECT *,
        json_type(img, '$.age') AS age_type,
        img->>'age' AS age_text,
        TRY_CAST(img->'age'->>'scale' AS INTEGER) AS age_scale,
        json_type(img->'age', '$.scale') AS age_scale_type,
        try(from_base64(img->'age'->>'value')) AS age_bytes,
        CASE WHEN json_type(img, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(img->>'id' AS BIGINT) END AS img_id
    FROM msg_fields
),
msg_unscaled AS (
    SELECT *,
        CASE WHEN octet_length(age_bytes) BETWEEN 1 AND 15 THEN
            ('0x' || hex(age_bytes))::HUGEINT
            - CASE WHEN left(hex(age_bytes), 1) IN ('8', '9', 'A', 'B', 'C', 'D', 'E', 'F') THEN (1::HUGEINT << (8 * octet_length(age_bytes))) ELSE 0 END
        END AS unscaled
    FROM msg_age
),
msg_decoded AS (
    SELECT *,
        CASE
            WHEN age_type IS NULL OR age_type = 'NULL' THEN 0.00::DECIMAL(5, 2)
            WHEN age_type = 'OBJECT' THEN
                CASE WHEN age_scale_type IN ('UBIGINT', 'BIGINT') AND unscaled IS NOT NULL THEN
                    TRY_CAST(
                        CASE WHEN age_scale <= 2 THEN unscaled * (10::HUGEINT ** (2 - age_scale))::HUGEINT
                             ELSE sign(unscaled) * ((abs(unscaled) + 5 * (10::HUGEINT ** (age_scale - 3))::HUGEINT)
                                                    // (10::HUGEINT ** (age_scale - 2))::HUGEINT)
                        END AS DECIMAL(7, 0)
                    ) / 100
                END
            WHEN regexp_matches(trim(age_text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN
                round(TRY_CAST(trim(age_text) AS DECIMAL(38, 18)), 2)
        END AS age_exact
    FROM msg_unscaled
),
classified AS (
    SELECT
        kafka_partition,
        kafka_offset,
        msg_ts,
        value,
        CASE
            WHEN value IS NULL THEN NULL
            WHEN j IS NULL THEN 'not a JSON object'
            WHEN img_id IS NULL OR img_id <= 0 THEN 'image without a positive integer id'
            WHEN age_exact IS NULL OR abs(age_exact) >= 1000 THEN 'age is not a number or does not fit decimal(5,2)'
        END AS reason,
        img_id AS id,
        coalesce(img->>'name', '') AS name,
        coalesce(img->>'email', '') AS email,
        CASE WHEN abs(age_exact) < 1000 THEN age_exact::DECIMAL(5, 2) END AS age,
        coalesce(img->>'gender', '') AS gender,
        coalesce(img->>'country', '') AS country,
        coalesce(img->>'address', '') AS address,
        coalesce(img->>'phone', '') AS phone,
        CASE WHEN is_envelope THEN envelope_delete
             ELSE coalesce(img->>'op' = 'd', false) OR coalesce(img->>'__deleted' = 'true', false)
        END::INTEGER AS is_deleted,
        TIMESTAMP '2024-04-01 00:00:00' AS updated_at,
        kafka_offset AS seq
    FROM msg_decoded
),
decoded AS (
    SELECT kafka_partition, id, name, email, age, gender, country, address, phone, is_deleted, updated_at, seq
    FROM classified
    WHERE value IS NOT NULL AND reason IS NULL
),
latest_dim AS (
    SELECT id, name, email, age, gender, country, address, phone, is_deleted, updated_at, seq
    FROM decoded
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, kafka_partition DESC) = 1
),
live_dim AS (
    SELECT * FROM latest_dim WHERE is_deleted = 0
)
