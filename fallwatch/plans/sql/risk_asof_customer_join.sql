SELECT customer, risk_time, score, msg_time AS record_time, phone, birthYear
FROM readings LEFT JOIN records ON customer = email AND msg_time <= risk_time
QUALIFY row_number() OVER (
    PARTITION BY customer, risk_time, score ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
