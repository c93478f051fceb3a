SELECT customer, risk_time, score, row_number() OVER w AS reading_number,
       score::DOUBLE - lag(score::DOUBLE) OVER w AS score_change,
       (epoch_us(risk_time) - lag(epoch_us(risk_time)) OVER w) / 1e6 AS seconds_since,
       avg(score) OVER (
           PARTITION BY customer ORDER BY risk_time RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND CURRENT ROW
       ) AS mean_30_days
FROM readings WINDOW w AS (PARTITION BY customer ORDER BY risk_time, score)
