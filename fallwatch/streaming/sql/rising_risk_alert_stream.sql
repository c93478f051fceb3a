WITH numbered AS (
    SELECT *, count(*) FILTER (score < 5) OVER (PARTITION BY customer ORDER BY risk_time, score) AS streak FROM readings
)
SELECT customer, min(risk_time) OVER w AS streak_start, risk_time AS alert_time, score AS alert_score
FROM numbered WHERE score >= 5
WINDOW w AS (PARTITION BY customer, streak ORDER BY risk_time, score)
QUALIFY row_number() OVER w = 3
