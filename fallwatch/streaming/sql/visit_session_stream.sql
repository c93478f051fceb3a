WITH marked AS (
    SELECT *, risk_time > lag(risk_time) OVER (PARTITION BY customer ORDER BY risk_time) + INTERVAL 30 MINUTES AS opens
    FROM readings
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer ORDER BY risk_time) AS visit FROM marked)
SELECT customer, min(risk_time) AS first_time, max(risk_time) AS last_time, count(*) AS readings,
       avg(score) AS mean_score
FROM numbered GROUP BY customer, visit
