SELECT customer, score FROM risk_rows
