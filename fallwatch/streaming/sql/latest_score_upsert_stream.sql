SELECT customer, risk_time, score FROM readings
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY risk_time DESC, score DESC) = 1
