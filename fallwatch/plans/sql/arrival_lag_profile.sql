SELECT msg_time::DATE AS msg_day, count(*) AS messages, count(*) FILTER (delay IS NULL) AS undated,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 60) AS over_minute,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       max(delay) AS max_lag_seconds
FROM (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, (epoch_us(msg_time) - epoch_us(risk_time)) / 1e6 AS delay
    FROM risk_rows
)
GROUP BY msg_day
