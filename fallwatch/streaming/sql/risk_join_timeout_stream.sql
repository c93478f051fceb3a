SELECT *, if(birthYear IS NULL, 'timed_out', 'enriched') AS status
FROM (
    SELECT msg_partition, msg_offset, customer, score, (
        SELECT last(r.birthYear ORDER BY r.msg_time, r.msg_partition, r.msg_offset) FROM records r
        WHERE r.email = e.customer AND r.msg_time <= e.msg_time + INTERVAL 1 HOUR
    ) AS birthYear
    FROM risk_rows e WHERE customer IS NOT NULL
)
