SELECT test_id, customer, make_timestamp(stop) AS risk_time,
       (micros + lag(micros, 1) OVER w - lag(micros, 2) OVER w - lag(micros, 3) OVER w) / 2e6 AS score
FROM (
    SELECT DISTINCT test_id, customer, epoch_us(stopped_at) AS stop, stop - epoch_us(started_at) AS micros
    FROM step_tests WHERE customer IS NOT NULL AND len(step_ms) >= 30 AND stopped_at > started_at
)
WINDOW w AS (PARTITION BY customer ORDER BY stop, test_id)
QUALIFY score IS NOT NULL
