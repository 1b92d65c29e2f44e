SELECT 'customers_raw' AS table_name, customer_id AS key_value, count(*) AS row_count
FROM customers_raw GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'accounts_raw', account_id, count(*)
FROM accounts_raw GROUP BY account_id HAVING account_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'transactions_raw', transaction_id, count(*)
FROM transactions_raw GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) > 1
