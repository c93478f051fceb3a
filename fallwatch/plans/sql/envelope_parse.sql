SELECT msg_partition, msg_offset, doc->>'key' AS key, doc->>'value' AS value, doc->>'expiredType' AS expiredType,
       doc->>'expiredValue' AS expiredValue, doc->>'existType' AS existType,
       CASE WHEN json_type(doc->'ch') = 'BOOLEAN' THEN (doc->>'ch')::BOOLEAN END AS ch,
       CASE WHEN json_type(doc->'incr') = 'BOOLEAN' THEN (doc->>'incr')::BOOLEAN END AS incr,
       list_transform(entry_list, lambda entry: CASE WHEN json_type(entry) = 'OBJECT'
           THEN {'element': entry->>'element', 'score': entry->>'score'} END) AS zSetEntries
FROM envelopes
