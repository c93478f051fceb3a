WITH waits AS (
    SELECT date_trunc('week', registered_at)::DATE AS week_start,
           (epoch_us(scored_at) - epoch_us(least(registered_at, scored_at))) / 3600e6 AS hours
    FROM (SELECT email, min(msg_time) AS registered_at FROM records GROUP BY email)
    LEFT JOIN (SELECT customer, min(risk_time) AS scored_at FROM readings GROUP BY customer) ON email = customer
)
SELECT week_start, count(*) AS registered, count(hours) AS scored, count(*) FILTER (hours <= 168) AS scored_in_week,
       median(hours) AS median_wait_hours
FROM waits GROUP BY week_start
