-- Each card-present use compared with every earlier use of its account within the hour.
WITH used AS (
  SELECT *, row_number() OVER () AS n, upper(trim(country, ' ')) AS place FROM ({{conformed_transactions}})
  WHERE channel IN ('POS', 'ATM') AND account_id IS NOT NULL AND txn_timestamp IS NOT NULL AND country IS NOT NULL)
SELECT any_value(a.transaction_id) AS transaction_id, any_value(a.account_id) AS account_id,
       any_value(a.txn_timestamp) AS txn_timestamp, any_value(a.amount) AS amount, any_value(a.merchant) AS merchant,
       any_value(a.channel) AS channel, any_value(a.country) AS country,
       list_sort(list(DISTINCT b.place)) AS other_countries
FROM used a JOIN used b ON a.account_id = b.account_id AND a.place <> b.place
  AND b.txn_timestamp BETWEEN a.txn_timestamp - INTERVAL 1 HOUR AND a.txn_timestamp
GROUP BY a.n
