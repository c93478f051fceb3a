SELECT customer, score, risk_time::DATE AS riskDate FROM risk_rows
