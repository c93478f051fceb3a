WITH scores AS (
    SELECT test_id, customer, make_timestamp(stop) AS risk_time,
           (micros + lag(micros, 1) OVER w - lag(micros, 2) OVER w - lag(micros, 3) OVER w) / 2e6 AS score
    FROM (
        SELECT DISTINCT test_id, customer, epoch_us(stopped_at) AS stop, stop - epoch_us(started_at) AS micros
        FROM step_tests WHERE customer IS NOT NULL AND len(step_ms) >= 30 AND stopped_at > started_at
    )
    WINDOW w AS (PARTITION BY customer ORDER BY stop, test_id)
    QUALIFY score IS NOT NULL
),
calculated AS (SELECT customer, risk_time, arg_max(score, test_id) AS calculated_score FROM scores GROUP BY ALL),
published AS (
    SELECT customer, risk_time, max(score) AS published_score FROM readings
    WHERE customer IN (SELECT customer FROM step_tests) GROUP BY ALL
)
SELECT customer, risk_time, calculated_score, published_score,
       CASE WHEN published_score IS NULL THEN 'unpublished'
            WHEN calculated_score IS NULL THEN 'unexplained'
            WHEN abs(calculated_score - published_score::DOUBLE) <= 1 THEN 'match'
            ELSE 'mismatch' END AS status
FROM calculated FULL JOIN published USING (customer, risk_time)
