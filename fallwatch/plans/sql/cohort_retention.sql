WITH weeks AS (SELECT DISTINCT customer, date_trunc('week', risk_time)::DATE AS week FROM readings),
cohorts AS (
    SELECT customer, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY customer
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (customer) GROUP BY cohort_week, weeks_later, cohort_size
