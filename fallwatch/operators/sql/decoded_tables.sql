-- The input tables decoded by the payload rules, for the statements of all jobs to build on.
-- Instants become plain UTC timestamps here, so that nothing later depends on the session's time zone.
WITH
-- Over hex digits: a run of ASCII, one well-formed or cut-off UTF-8 sequence, or one stray byte.
utf8 AS (
    SELECT '(?:[0-7].)+|(?:C[2-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-CEF][89AB].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..' AS piece
),
-- Every record key and value as text, and as a JSON object with its fields last first, so that the
-- last of a repeated name is the one found.
payloads AS (
    SELECT bytes, text,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN '{' || array_to_string(list_reverse(list_transform(
               list_zip(json_keys(text), json_extract(text, '$.*')),
               lambda f: to_json(f[1]) || ':' || f[2])), ',') || '}' END AS doc
    FROM (
        SELECT bytes, coalesce(try(decode(bytes)), array_to_string(list_transform(
            regexp_extract_all(hex(bytes), piece), lambda h: coalesce(try(decode(unhex(h))), chr(65533))), '')) AS text
        FROM (SELECT key FROM risk_events UNION SELECT value FROM risk_events UNION SELECT value FROM store_changes)
            AS raw(bytes), utf8
    )
),
risk_rows AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, key, text, doc,
           doc->>'customer' AS customer,
           CASE WHEN json_type(doc->'score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR (doc->>'score') IN ('NaN', 'Infinity', '-Infinity') THEN (doc->>'score')::FLOAT END AS score,
           CASE WHEN regexp_full_match(doc->>'riskDate', '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?Z)?')
                THEN try_cast(doc->>'riskDate' AS TIMESTAMP) END AS risk_time
    FROM risk_events LEFT JOIN payloads ON value = bytes
),
readings AS (
    SELECT DISTINCT customer, risk_time, score FROM risk_rows
    WHERE customer IS NOT NULL AND risk_time IS NOT NULL AND isfinite(score)
),
envelopes AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, text, doc,
           CASE WHEN json_type(doc->'zSetEntries') = 'ARRAY'
                THEN json_extract(doc, '$.zSetEntries[*]') END AS entry_list
    FROM store_changes LEFT JOIN payloads ON value = bytes
),
-- Every base64 text in the envelopes, decoded as the payloads are.
decoded AS (
    SELECT encoded, text AS clear,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN '{' || array_to_string(list_reverse(list_transform(
               list_zip(json_keys(text), json_extract(text, '$.*')),
               lambda f: to_json(f[1]) || ':' || f[2])), ',') || '}' END AS member
    FROM (
        SELECT encoded, coalesce(try(decode(bytes)), array_to_string(list_transform(
            regexp_extract_all(hex(bytes), piece), lambda h: coalesce(try(decode(unhex(h))), chr(65533))), '')) AS text
        FROM (
            SELECT encoded, regexp_replace(encoded, '\s', '', 'g') AS packed,
                   CASE WHEN regexp_full_match(packed, '[A-Za-z0-9+/]*={0,2}') THEN try(from_base64(
                       if(packed LIKE '%=', packed, packed || repeat('=', (4 - len(packed) % 4) % 4)))) END AS bytes
            FROM (
                SELECT doc->>'key' FROM envelopes
                UNION SELECT unnest(entry_list)->>'element' FROM envelopes
                UNION SELECT unnest(json_extract_string(doc, '$.members[*]')) FROM envelopes
            ) AS raw(encoded)
        ), utf8
    )
),
changes AS (
    SELECT e.*, name.clear AS set_name, head.clear AS member_text, head.member,
           head.member->>'customerName' AS customerName, head.member->>'email' AS email,
           head.member->>'phone' AS phone, head.member->>'birthDay' AS birthDay
    FROM envelopes e
    LEFT JOIN decoded name ON name.encoded = (doc->>'key')
    LEFT JOIN decoded head ON head.encoded = (entry_list[1]->>'element')
),
entries AS (
    SELECT DISTINCT msg_time, msg_partition, msg_offset, doc, set_name, entry_index::INT AS entry_index,
           clear AS member_text, member->>'email' AS email, entry->>'score' AS entry_score
    FROM (
        SELECT * EXCLUDE (member), unnest(entry_list) AS entry, unnest(range(len(entry_list))) AS entry_index
        FROM changes
    )
    LEFT JOIN decoded ON encoded = (entry->>'element')
),
removals AS (
    SELECT DISTINCT msg_time, msg_partition, msg_offset, set_name, clear AS member_text
    FROM (SELECT *, unnest(json_extract_string(doc, '$.members[*]')) AS encoded FROM changes)
    JOIN decoded USING (encoded)
),
records AS (
    SELECT msg_time, msg_partition, msg_offset, customerName, email, phone, birthDay,
           split_part(birthDay, '-', 1) AS birthYear,
           CASE WHEN regexp_full_match(birthDay, '\d{4}-\d\d-\d\d') THEN try_cast(birthDay AS DATE) END AS born
    FROM changes WHERE email IS NOT NULL AND birthDay IS NOT NULL
),
last_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
),
dumped AS (
    SELECT member_text, member->>'customerName' AS customerName, member->>'email' AS email, member->>'phone' AS phone,
           member->>'birthDay' AS birthDay, split_part(member->>'birthDay', '-', 1) AS birthYear
    FROM (SELECT *, CASE WHEN try(json_type(member_text)) = 'OBJECT' THEN member_text END AS member FROM customer_dump)
),
listing AS (
    SELECT * FROM dumped WHERE email IS NOT NULL AND birthDay IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY member_text DESC) = 1
),
pairs AS (
    SELECT customer, score, email, birthYear, risk_time,
           CASE WHEN isnan(score) THEN 'NaN'
                WHEN isinf(score) THEN if(score > 0, 'Infinity', '-Infinity')
                WHEN score = 0 OR (abs(score) >= 1e-3 AND abs(score) < 1e7) THEN score::VARCHAR
                ELSE regexp_replace(list_filter(
                    list_transform(range(1, 9), lambda places: printf('%.' || places || 'E', score)),
                    lambda spelling: spelling::FLOAT = score)[1], 'E\+?(-?)0*', 'E\1') END AS score_text
    FROM risk_rows JOIN records ON customer = email
)
