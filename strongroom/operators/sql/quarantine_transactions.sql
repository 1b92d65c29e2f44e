WITH t AS ({{conformed_transactions}})
SELECT transaction_id, account_id, txn_timestamp, amount, currency, v AS violations FROM (
  SELECT *, list_filter([
      CASE WHEN account_id IS NULL THEN 'account_id' END,
      CASE WHEN txn_timestamp IS NULL THEN 'txn_timestamp' END,
      CASE WHEN amount IS NULL THEN 'amount' END,
      CASE WHEN currency IS NULL THEN 'currency' END,
      CASE WHEN amount <= 0 THEN 'amount_positive' END],
    lambda x: x IS NOT NULL) AS v FROM t) q
WHERE len(v) > 0
