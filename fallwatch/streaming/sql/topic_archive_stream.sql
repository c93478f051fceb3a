SELECT source, make_timestamp(epoch_us(msg_time))::DATE AS msg_day, msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes
FROM (SELECT 'risk_events' AS source, * FROM risk_events UNION SELECT 'store_changes', * FROM store_changes)
GROUP BY ALL
