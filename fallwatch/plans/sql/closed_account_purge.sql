-- The dump is an addition that sorts before every message of its instant.
WITH actions AS (
    SELECT member_text, msg_time, msg_partition, msg_offset, false AS removed FROM entries WHERE set_name = 'Customer'
    UNION ALL SELECT member_text, msg_time, msg_partition, msg_offset, true FROM removals WHERE set_name = 'Customer'
    UNION ALL SELECT member_text, TIMESTAMP '2025-05-01', NULL, NULL, false FROM customer_dump
),
addressed AS (
    SELECT lower(trim(email, ' ')) AS address, msg_time, removed,
           row_number() OVER (PARTITION BY member_text
               ORDER BY msg_time DESC, msg_partition DESC NULLS LAST, msg_offset DESC, removed DESC) = 1 AS is_last
    FROM actions
    JOIN (SELECT member_text, email FROM dumped UNION SELECT clear, member->>'email' FROM decoded) USING (member_text)
),
closed AS (
    SELECT address, max(msg_time) FILTER (removed) AS closed_at FROM addressed WHERE address != ''
    GROUP BY address HAVING bool_and(removed) FILTER (is_last)
),
owners AS (
    SELECT coalesce(named.address, keyed.address) AS owner
    FROM risk_rows
    LEFT JOIN payloads record_keys ON record_keys.bytes = risk_rows.key
    LEFT JOIN closed named ON named.address = lower(trim(customer, ' '))
    LEFT JOIN closed keyed ON keyed.address = lower(trim(record_keys.text, ' '))
)
SELECT address, closed_at,
       (SELECT count(*) FROM owners WHERE owner = address) AS risk_rows,
       (SELECT count(*) FROM step_tests WHERE lower(trim(customer, ' ')) = address) AS test_rows,
       (SELECT count(*) FROM fall_followups WHERE lower(trim(customer, ' ')) = address) AS followup_rows
FROM closed
