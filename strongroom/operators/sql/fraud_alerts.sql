{{silver}}
SELECT t.transaction_id, t.account_id, c.customer_id, c.first_name, c.last_name, c.risk_segment,
       t.txn_timestamp, t.amount, t.currency, t.merchant, t.channel, t.country, t.flagged_reason
FROM t JOIN a ON a.account_id = t.account_id JOIN c ON c.customer_id = a.customer_id
WHERE t.is_flagged
