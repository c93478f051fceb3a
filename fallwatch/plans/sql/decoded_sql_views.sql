SELECT 'RedisSortedSet' AS view_name, 'key,existType,ch,incr,zSetEntries' AS column_names, count(*) AS row_count,
       count(*) FILTER ((doc->>'key') IS NOT NULL AND (doc->>'existType') IS NOT NULL AND entry_list IS NOT NULL
                        AND json_type(doc->'ch') = 'BOOLEAN' AND json_type(doc->'incr') = 'BOOLEAN') AS full_count
FROM envelopes
UNION ALL
SELECT 'CustomerRecords', 'customerName,email,phone,birthDay', count(*),
       count(customerName || email || phone || birthDay)
FROM changes
UNION ALL
SELECT 'email_birth_year', 'email,birthYear', count(*), count(*) FROM records
UNION ALL
SELECT 'CustomerRisk', 'customer,score,riskDate', count(*), count(customer || score || risk_time) FROM risk_rows
UNION ALL
SELECT 'customer_risk', 'customer,score', count(*), count(customer || score) FROM risk_rows
