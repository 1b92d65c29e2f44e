{{silver}}
SELECT account_id, account_type, txn_month, txn_count, total_amount,
       -- mean of cents rounded half up, in exact integer arithmetic
       CAST(CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 END
            AS DECIMAL(13,2)) AS avg_amount,
       flagged_txn_count
FROM (
  SELECT a.account_id, a.account_type,
         CAST(date_trunc('month', t.txn_timestamp) AS TIMESTAMP) AS txn_month,
         count(*) AS txn_count,
         CAST(sum(t.amount) AS DECIMAL(23,2)) AS total_amount,
         CAST(sum(t.amount * 100) AS HUGEINT) AS cents,
         count(t.amount) AS n,
         count(CASE WHEN t.is_flagged THEN 1 END) AS flagged_txn_count
  FROM t JOIN a ON a.account_id = t.account_id
  GROUP BY ALL) g
