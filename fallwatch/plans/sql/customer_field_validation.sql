SELECT DISTINCT * FROM (
    SELECT msg_partition, msg_offset,
           unnest([
               CASE WHEN NOT regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+') THEN 'bad_email' END,
               CASE WHEN born IS NULL THEN 'bad_birthday' END,
               CASE WHEN year(msg_time) - year(born) NOT BETWEEN 0 AND 120 THEN 'implausible_age' END,
               CASE WHEN phone IS NULL OR len(regexp_extract_all(phone, '[0-9]')) <> 10 THEN 'bad_phone' END,
               CASE WHEN customerName IS NULL OR trim(customerName, ' ') = '' THEN 'no_name' END
           ]) AS fault,
           email
    FROM records
) WHERE fault IS NOT NULL
