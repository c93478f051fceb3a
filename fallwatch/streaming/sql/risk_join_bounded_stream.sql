SELECT customer, score, birthYear, e.msg_time AS event_time, r.msg_time AS record_time
FROM risk_rows e JOIN records r ON customer = email
WHERE r.msg_time BETWEEN e.msg_time - INTERVAL 720 HOURS AND e.msg_time + INTERVAL 24 HOURS
