SELECT k.text AS key, e.text IS NOT NULL AS has_value FROM risk_rows e LEFT JOIN payloads k ON e.key = k.bytes
