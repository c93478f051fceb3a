SELECT customer, count(*) AS readings, min(risk_time) AS first_time, max(risk_time) AS last_time,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score, stddev_samp(score) AS stddev_score,
       CASE WHEN first_time = last_time THEN NULL WHEN min_score = max_score THEN 0
            ELSE regr_slope(score, days) END AS slope_per_day
FROM (
    SELECT *, (epoch_us(risk_time) - min(epoch_us(risk_time)) OVER (PARTITION BY customer)) / 86400e6 AS days
    FROM readings
)
GROUP BY customer
