WITH t AS ({{conformed_transactions}})
SELECT channel, txn_month, txn_count, flagged_count,
       -- 100 x flagged / rows, rounded half up to cents in integer arithmetic
       CAST(((20000 * flagged_count + txn_count) // (2 * txn_count)) / 100.0 AS DECIMAL(27,2))
         AS flagged_pct
FROM (
  SELECT channel, CAST(date_trunc('month', txn_timestamp) AS TIMESTAMP) AS txn_month,
         count(*) AS txn_count, count(*) FILTER (is_flagged) AS flagged_count
  FROM t WHERE txn_timestamp IS NOT NULL GROUP BY ALL) g
