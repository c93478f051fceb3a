SELECT DISTINCT e.msg_partition, e.msg_offset, customer, score, email, birthYear
FROM risk_rows e JOIN payloads k ON e.key = k.bytes JOIN last_records ON email = k.text
WHERE score IS NOT NULL AND NOT EXISTS (FROM records r WHERE r.email = e.customer)
