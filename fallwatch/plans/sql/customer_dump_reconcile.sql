WITH logged AS (
    SELECT member_text, msg_time, removed
    FROM (SELECT *, false AS removed FROM entries UNION ALL BY NAME SELECT *, true AS removed FROM removals)
    WHERE set_name = 'Customer' AND member_text IS NOT NULL AND msg_time < TIMESTAMP '2025-05-01'
    QUALIFY row_number() OVER (
        PARTITION BY member_text ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC, removed DESC) = 1
)
SELECT member_text,
       CASE WHEN removed IS NULL THEN 'never_logged'
            WHEN removed THEN 'removed_in_log'
            ELSE 'missing_from_dump' END AS finding,
       msg_time AS last_logged_at
FROM customer_dump FULL JOIN logged USING (member_text)
WHERE (set_score IS NOT NULL) = coalesce(removed, true)
