WITH centred AS (
    SELECT *, median(score::DOUBLE) OVER (PARTITION BY customer) AS median_score FROM readings
    QUALIFY count(*) OVER (PARTITION BY customer) >= 10
)
SELECT *, median(abs(score - median_score)) OVER (PARTITION BY customer) AS median_deviation FROM centred
QUALIFY median_deviation > 0 AND abs(score - median_score) > 5 * median_deviation
