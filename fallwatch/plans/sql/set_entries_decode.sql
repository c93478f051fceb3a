SELECT msg_partition, msg_offset, entry_index, set_name, member_text, entry_score FROM entries
