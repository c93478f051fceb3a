SELECT DISTINCT customer, risk_time, score, birthYear FROM readings JOIN records ON customer = email
