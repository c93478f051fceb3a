WITH updates AS (SELECT * FROM last_records WHERE msg_time >= TIMESTAMP '2025-05-01')
SELECT email, customerName, phone, birthDay, birthYear, msg_time AS updated_at FROM updates
UNION ALL
SELECT email, customerName, phone, birthDay, birthYear, NULL FROM listing ANTI JOIN updates USING (email)
