WITH gaps AS (
    SELECT customer, min(abs(epoch_us(e.msg_time) - epoch_us(r.msg_time))) AS micros
    FROM risk_rows e JOIN records r ON customer = email GROUP BY customer, e.msg_partition, e.msg_offset
)
SELECT bound_hours, count(*) FILTER (micros <= bound_hours * 3600000000) AS kept,
       count(*) FILTER (micros > bound_hours * 3600000000) AS lost,
       count(DISTINCT customer) FILTER (micros > bound_hours * 3600000000) AS customers_affected
FROM (VALUES (1), (24), (168), (720), (2160)) AS bounds(bound_hours) LEFT JOIN gaps ON true
GROUP BY bound_hours
