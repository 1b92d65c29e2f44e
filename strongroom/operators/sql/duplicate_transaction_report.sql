SELECT transaction_id, sum(n) AS copies, count(DISTINCT amount) AS distinct_amounts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) = 1 AS exact_copies
FROM (SELECT *, count(*) AS n FROM transactions_raw WHERE transaction_id IS NOT NULL GROUP BY ALL) d
GROUP BY transaction_id
HAVING sum(n) > 1
