SELECT doc->>'key' AS key, entry_list[1]->>'element' AS encodedCustomer FROM envelopes
