SELECT * FROM accounts_raw
