WITH marked AS (
    SELECT *, [customerName, phone, birthDay] IS DISTINCT FROM lag([customerName, phone, birthDay])
        OVER (PARTITION BY email ORDER BY msg_time, msg_partition, msg_offset) AS changed
    FROM (SELECT DISTINCT * FROM records)
),
numbered AS (
    SELECT *,
           (sum(changed::INT) OVER (PARTITION BY email ORDER BY msg_time, msg_partition, msg_offset))::INT
               AS version_number
    FROM marked
)
SELECT email, version_number, customerName, phone, birthDay, min(msg_time) AS valid_from,
       lead(min(msg_time)) OVER (PARTITION BY email ORDER BY version_number) AS valid_to, count(*) AS saves
FROM numbered GROUP BY email, version_number, customerName, phone, birthDay
