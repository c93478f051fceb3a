SELECT customer, risk_time AS last_scored_at, risk_time + INTERVAL 720 HOURS AS due_at
FROM (SELECT DISTINCT customer, risk_time FROM readings)
QUALIFY due_at < (SELECT max(msg_time) FROM risk_rows)
    AND coalesce(lead(risk_time) OVER (PARTITION BY customer ORDER BY risk_time) > due_at, true)
