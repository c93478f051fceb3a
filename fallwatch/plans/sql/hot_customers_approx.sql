SELECT customer, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM risk_rows WHERE customer IS NOT NULL GROUP BY customer
QUALIFY estimated_rows >= 0.0075 * total_rows
