WITH messages AS (
    SELECT source, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS sent
    FROM (
        SELECT 'risk_events' AS source, * FROM risk_events UNION SELECT 'store_changes', * FROM store_changes
    )
)
SELECT source, msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER w - 1 AS missing, lag(sent) OVER w AS time_before, sent AS time_after
FROM messages WINDOW w AS (PARTITION BY source, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
