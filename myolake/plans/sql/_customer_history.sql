-- Fragment: every customer version with its period; needs ``decoded_changes``.
dated AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY seq, kafka_partition) AS version,
        max(msg_ts) OVER (PARTITION BY id ORDER BY seq, kafka_partition) AS valid_from
    FROM classified
    WHERE value IS NOT NULL AND reason IS NULL
),
history AS (
    SELECT id, version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
           name, email, age, gender, country, address, phone, is_deleted, seq
    FROM dated
)
