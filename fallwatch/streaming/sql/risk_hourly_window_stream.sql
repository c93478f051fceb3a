SELECT date_trunc('hour', risk_time) AS window_start, count(*) FILTER (NOT late) AS events,
       count(*) FILTER (late) AS late_events, avg(score) FILTER (NOT late) AS mean_score,
       max(score) FILTER (NOT late) AS max_score
FROM (SELECT *, msg_time > risk_time + INTERVAL 24 HOURS AS late FROM risk_rows)
WHERE risk_time IS NOT NULL AND isfinite(score) GROUP BY window_start
