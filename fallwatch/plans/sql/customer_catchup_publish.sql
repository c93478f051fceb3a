WITH missed AS (
    SELECT email, member_text, set_score FROM dumped JOIN customer_dump USING (member_text)
    ANTI JOIN records USING (email)
    ANTI JOIN (FROM removals WHERE set_name = 'Customer' AND msg_time >= TIMESTAMP '2025-05-01') USING (member_text)
    WHERE email IS NOT NULL AND birthDay IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY member_text DESC) = 1
),
listed AS (
    SELECT email, '[{"element":"' || to_base64(encode(member_text)) || '","score":' || CASE
        WHEN isnan(set_score) THEN '"NaN"'
        WHEN isinf(set_score) THEN if(set_score > 0, '"Infinity"', '"-Infinity"')
        WHEN set_score = 0 OR (abs(set_score) >= 1e-3 AND abs(set_score) < 1e7) THEN set_score::VARCHAR
        ELSE regexp_replace(list_filter(
            list_transform(range(1, 17), lambda places: printf('%.' || places || 'E', set_score)),
            lambda spelling: try_cast(spelling AS DOUBLE) = set_score)[1], 'E\+?(-?)0*', 'E\1') END || '}]' AS added
    FROM missed
)
SELECT email, '{"key":"' || to_base64(encode('Customer')) || '","existType":"NONE","ch":false,"incr":false,'
    || '"zSetEntries":' || added || ',"zsetEntries":' || added || '}' AS value
FROM listed
