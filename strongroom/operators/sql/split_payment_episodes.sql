-- Each payment's sum over the 24 hours before it; suspicious ones chained into episodes.
WITH paid AS (
  SELECT account_id, txn_timestamp AS moment, amount FROM ({{conformed_latest_transactions}})
  WHERE is_flagged IS NOT TRUE AND amount > 0 AND account_id IS NOT NULL AND txn_timestamp IS NOT NULL),
sums AS (
  SELECT account_id, moment, sum(amount) OVER (PARTITION BY account_id ORDER BY moment
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS total FROM paid),
marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY account_id ORDER BY moment) > INTERVAL 24 HOUR, true) AS starts
  FROM sums WHERE total > 3000),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY account_id ORDER BY moment) AS episode FROM marked)
SELECT account_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS suspicious_txns,
       CAST(max(total) AS DECIMAL(23,2)) AS peak_amount
FROM numbered GROUP BY account_id, episode
