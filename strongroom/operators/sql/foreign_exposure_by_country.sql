{{silver}}
SELECT t.country, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(23,2)) AS total_amount,
       count(*) FILTER (t.is_flagged) AS flagged_count, count(DISTINCT a.customer_id) AS customers
FROM t LEFT JOIN a ON a.account_id = t.account_id
WHERE t.is_foreign
GROUP BY t.country
