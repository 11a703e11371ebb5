WITH {decoded_changes}
SELECT kafka_partition, kafka_offset, value, reason FROM classified WHERE reason IS NOT NULL
