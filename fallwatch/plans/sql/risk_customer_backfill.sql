SELECT customer, score, email, birthYear, risk_time::DATE AS riskDate FROM pairs
