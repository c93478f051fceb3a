SELECT text AS value FROM risk_rows
