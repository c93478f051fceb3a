WITH counts AS (
    SELECT email, count(*) AS records, count(DISTINCT birthYear) AS birth_years,
           (SELECT count(*) FROM risk_rows WHERE customer = email) AS risk_rows
    FROM records GROUP BY email HAVING count(*) > 1
)
SELECT *, records * risk_rows AS published_rows, published_rows - risk_rows AS surplus_rows FROM counts
