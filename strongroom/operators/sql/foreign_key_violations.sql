{{silver}}
SELECT 'accounts_to_customers' AS relation, a.account_id AS child_id, a.customer_id AS parent_id
FROM a WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT 'transactions_to_accounts', t.transaction_id, t.account_id
FROM t WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.account_id = t.account_id)
