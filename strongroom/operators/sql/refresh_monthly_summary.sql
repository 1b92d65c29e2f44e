SELECT * FROM ({{monthly_transaction_summary}}) m
WHERE txn_month = TIMESTAMP '2025-11-01 00:00:00'
