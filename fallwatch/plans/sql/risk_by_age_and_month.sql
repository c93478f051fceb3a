WITH banded AS (
    SELECT customer, score, strftime(risk_time, '%Y-%m') AS month, year(risk_time) - year(born) AS age,
           CASE WHEN age BETWEEN 0 AND 120 THEN (age // 10 * 10)::VARCHAR ELSE 'unknown' END AS band
    FROM readings LEFT JOIN last_records ON customer = email
)
SELECT coalesce(band, 'all') AS age_band, coalesce(month, 'all') AS risk_month, count(*) AS readings,
       count(DISTINCT customer) AS customers, avg(score) AS mean_score
FROM banded GROUP BY CUBE (band, month) HAVING count(*) > 0
