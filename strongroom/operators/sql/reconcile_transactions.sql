-- One outcome for every landed row, found by looking its account and customer up.
WITH placed AS (
  SELECT CAST(round(t.amount, 2) AS DECIMAL(12, 2)) AS amount,
         CASE WHEN t.transaction_id IS NULL THEN 'null_id' WHEN a.account_id IS NULL THEN 'no_account'
              WHEN c.customer_id IS NULL THEN 'no_customer' ELSE 'in_customer_360' END AS outcome
  FROM transactions_raw t LEFT JOIN ({{conformed_accounts}}) a ON a.account_id = t.account_id
  LEFT JOIN ({{conformed_customers}}) c ON c.customer_id = a.customer_id)
SELECT o.outcome, count(p.outcome) AS row_count,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(23, 2)) AS total_amount
FROM (VALUES ('null_id'), ('no_account'), ('no_customer'), ('in_customer_360')) o(outcome)
LEFT JOIN placed p ON p.outcome = o.outcome GROUP BY o.outcome
