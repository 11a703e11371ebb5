SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, msg_key, value, msg_ts
FROM crm_cdc_messages
WHERE topic = 'dbz.public.customers'
