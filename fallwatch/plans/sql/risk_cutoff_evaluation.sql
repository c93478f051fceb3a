-- Holds every case against every cut-off, and every fall against every other case.
WITH cases AS (
    SELECT fell, score FROM fall_followups JOIN readings USING (customer)
    WHERE fell IS NOT NULL AND risk_time < period_start::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY followup_id ORDER BY risk_time DESC, score DESC) = 1
),
counted AS (
    SELECT cutoff,
           count(*) FILTER (fell AND score >= cutoff) AS caught_falls,
           count(*) FILTER (fell AND score < cutoff) AS missed_falls,
           count(*) FILTER (NOT fell AND score >= cutoff) AS false_alarms,
           count(*) FILTER (NOT fell AND score < cutoff) AS true_clears
    FROM (SELECT DISTINCT score AS cutoff FROM cases), cases GROUP BY cutoff
)
SELECT *, caught_falls / nullif(caught_falls + missed_falls, 0) AS sensitivity,
       true_clears / nullif(true_clears + false_alarms, 0) AS specificity,
       (SELECT avg((a.score > b.score)::INT + (a.score >= b.score)::INT) / 2
        FROM cases a, cases b WHERE a.fell AND NOT b.fell) AS auc
FROM counted
