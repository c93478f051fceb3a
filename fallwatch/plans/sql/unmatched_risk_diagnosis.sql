SELECT customer, count(DISTINCT (msg_partition, msg_offset)) AS messages,
       CASE WHEN customer IN (SELECT email FROM changes) THEN 'no_birthday'
            WHEN customer IN (SELECT email FROM entries WHERE entry_index > 0) THEN 'later_entry'
            WHEN customer IN (SELECT email FROM dumped) THEN 'only_in_dump'
            WHEN lower(trim(customer, ' ')) IN (SELECT lower(trim(email, ' ')) FROM records) THEN 'case_or_space'
            ELSE 'unknown' END AS cause
FROM risk_rows ANTI JOIN records ON customer = email
WHERE customer IS NOT NULL GROUP BY customer
