SELECT msg_partition, msg_offset, k.text AS key, e.text AS value, customer, score, risk_time::DATE AS riskDate
FROM risk_rows e LEFT JOIN payloads k ON e.key = k.bytes
