SELECT customer, score, email, birthYear FROM risk_rows LEFT JOIN listing ON customer = email
WHERE customer IS NOT NULL
