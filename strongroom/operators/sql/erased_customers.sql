-- Known customers whose accounts are all closed, with the rows that belong to them.
WITH newest AS (
  SELECT a.* FROM accounts_raw a JOIN (SELECT account_id, max(open_date) AS d FROM accounts_raw GROUP BY account_id) m
  ON a.account_id = m.account_id AND a.open_date IS NOT DISTINCT FROM m.d),
owned AS (SELECT DISTINCT customer_id, account_id FROM newest WHERE customer_id IS NOT NULL),
gone AS (
  SELECT customer_id FROM owned WHERE customer_id IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)
  GROUP BY customer_id
  HAVING bool_and(account_id NOT IN (SELECT account_id FROM newest WHERE status IS DISTINCT FROM 'CLOSED')))
SELECT customer_id,
       (SELECT count(*) FROM customers_raw c WHERE c.customer_id = gone.customer_id) AS customer_rows,
       (SELECT count(*) FROM owned o WHERE o.customer_id = gone.customer_id) AS accounts,
       (SELECT count(*) FROM owned o JOIN accounts_raw a USING (account_id) WHERE o.customer_id = gone.customer_id) AS account_rows,
       (SELECT count(*) FROM owned o JOIN transactions_raw t USING (account_id) WHERE o.customer_id = gone.customer_id) AS transaction_rows
FROM gone
