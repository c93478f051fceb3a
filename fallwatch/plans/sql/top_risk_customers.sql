SELECT risk_month, (row_number() OVER (PARTITION BY risk_month ORDER BY avg(score) DESC, customer))::INT AS place,
       customer, count(*) AS readings, avg(score) AS mean_score
FROM (SELECT *, strftime(risk_time, '%Y-%m') AS risk_month FROM readings)
GROUP BY risk_month, customer HAVING count(*) >= 4
QUALIFY place <= 100
