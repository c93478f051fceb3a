SELECT customer, date_trunc('week', risk_time) - to_weeks(weeks_back) AS window_start, count(*) AS readings,
       avg(score) AS mean_score, max(score) AS max_score
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM readings)
GROUP BY customer, window_start
