WITH {decoded_changes},
bounds AS (
    SELECT max(msg_ts) - INTERVAL 1 DAY AS start_ts, max(msg_ts) AS end_ts
    FROM crm_cdc_messages
    WHERE topic = 'dbz.public.customers'
),
timed AS (
    SELECT * FROM classified WHERE value IS NOT NULL AND reason IS NULL
),
before_state AS (
    SELECT id, name, email, age, gender, country, address, phone, is_deleted, seq
    FROM timed
    WHERE msg_ts <= (SELECT start_ts FROM bounds)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, kafka_partition DESC) = 1
),
after_state AS (
    SELECT id, name, email, age, gender, country, address, phone, is_deleted, seq
    FROM timed
    WHERE msg_ts <= (SELECT end_ts FROM bounds)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, kafka_partition DESC) = 1
),
paired AS (
    SELECT
        coalesce(a.id, b.id) AS id,
        coalesce(b.is_deleted = 0, false) AS live_before,
        coalesce(a.is_deleted = 0, false) AS live_after,
        list_filter([
            CASE WHEN b.name IS DISTINCT FROM a.name THEN 'name' END,
            CASE WHEN b.email IS DISTINCT FROM a.email THEN 'email' END,
            CASE WHEN b.age IS DISTINCT FROM a.age THEN 'age' END,
            CASE WHEN b.gender IS DISTINCT FROM a.gender THEN 'gender' END,
            CASE WHEN b.country IS DISTINCT FROM a.country THEN 'country' END,
            CASE WHEN b.address IS DISTINCT FROM a.address THEN 'address' END,
            CASE WHEN b.phone IS DISTINCT FROM a.phone THEN 'phone' END
        ], lambda x: x IS NOT NULL) AS differing,
        b.seq AS seq_before,
        a.seq AS seq_after
    FROM before_state b FULL OUTER JOIN after_state a ON a.id = b.id
),
labelled AS (
    SELECT *,
        CASE WHEN live_after AND NOT live_before THEN 'added'
             WHEN live_before AND NOT live_after THEN 'removed'
             WHEN live_before AND live_after AND len(differing) > 0 THEN 'changed'
        END AS change
    FROM paired
)
SELECT id, change, CASE WHEN change = 'changed' THEN differing ELSE []::VARCHAR[] END AS changed_columns, seq_before, seq_after
FROM labelled
WHERE change IS NOT NULL
