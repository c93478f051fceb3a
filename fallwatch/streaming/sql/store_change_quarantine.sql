SELECT msg_partition, msg_offset,
       CASE WHEN doc IS NULL THEN 'bad_envelope'
            WHEN entry_list IS NULL THEN 'no_entry_list'
            WHEN len(entry_list) = 0 THEN 'empty_entry_list'
            WHEN member_text IS NULL THEN 'bad_element'
            WHEN member IS NULL THEN 'not_json'
            WHEN email IS NULL THEN 'no_email'
            ELSE 'no_birthday' END AS reason
FROM changes WHERE email IS NULL OR birthDay IS NULL
