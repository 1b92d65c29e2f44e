SELECT * FROM transactions_raw
