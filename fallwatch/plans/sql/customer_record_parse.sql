SELECT msg_partition, msg_offset, member_text, customerName, email, phone, birthDay FROM changes
