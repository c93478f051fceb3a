SELECT CASE WHEN age BETWEEN 0 AND 120 THEN (age // 10 * 10)::VARCHAR ELSE 'unknown' END AS age_band,
       count(*) AS calls, count(fell) AS answered, count(*) FILTER (fell) AS falls, avg(fell::INT) AS fall_rate
FROM (
    SELECT fell, year(period_start) - year(born) AS age FROM fall_followups LEFT JOIN last_records ON customer = email
)
GROUP BY age_band
