SELECT text AS value FROM envelopes
