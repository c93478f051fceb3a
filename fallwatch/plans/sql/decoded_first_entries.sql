SELECT doc->>'key' AS key, member_text AS encodedCustomer FROM changes
