-- uses: parsed_records
SELECT topic, m.partition_no, msg_offset, reason, field_name, payload
FROM topic_messages m
JOIN parsed_records r ON (r.dataset, r.partition_no, position) = (m.dataset, m.partition_no, msg_offset)
WHERE reason IS NOT NULL
