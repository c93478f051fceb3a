WITH loaded AS (
    SELECT customer, risk_time, score, if(min(msg_time) < TIMESTAMP '2025-04-01', 1, 2) AS first_load
    FROM risk_rows SEMI JOIN readings USING (customer, risk_time, score) GROUP BY customer, risk_time, score
)
SELECT risk_time::DATE AS risk_day, count(*) AS readings, count(DISTINCT customer) AS customers,
       avg(score) AS mean_score, max(first_load) AS last_load
FROM loaded GROUP BY risk_day
