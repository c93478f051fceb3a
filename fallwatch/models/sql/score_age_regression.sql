WITH aged AS (
    SELECT score, (risk_time::DATE - born) / 365.25::DOUBLE AS age FROM readings JOIN last_records ON customer = email
)
SELECT count(*) AS readings,
       unnest(CASE WHEN min(age) < max(age) AND min(score) < max(score) THEN
           {'slope': regr_slope(score, age), 'intercept': regr_intercept(score, age),
            'r_squared': regr_r2(score, age)} END)
FROM aged WHERE age BETWEEN 0 AND 120
