WITH checked AS (
    SELECT DISTINCT test_id, customer,
           CASE WHEN coalesce(len(step_ms), 0) < 30 THEN 'unfinished'
                WHEN stopped_at IS NULL OR stopped_at <= started_at THEN 'bad_clock'
                WHEN len(step_ms) > 30 OR list_count(step_ms) < 30 OR list_min(step_ms) <= 0 THEN 'bad_steps'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN step_ms END AS steps
    FROM step_tests
)
SELECT test_id, customer, status, 60000 / list_avg(steps) AS steps_per_minute,
       list_stddev_samp(steps) / list_avg(steps) AS unevenness,
       abs(list_sum(steps[1:30:2]) - list_sum(steps[2:30:2])) / list_sum(steps) AS imbalance
FROM checked
