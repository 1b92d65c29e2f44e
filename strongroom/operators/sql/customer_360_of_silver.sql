owned AS (SELECT customer_id, count(*) AS accounts, count_if(status = 'ACTIVE') AS active FROM a GROUP BY ALL),
moved AS (
  SELECT a.customer_id, count(*) AS txns, sum(t.amount) AS total, count_if(t.is_flagged) AS flagged, max(t.txn_timestamp) AS last_at
  FROM a JOIN t USING (account_id) GROUP BY ALL)
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.phone, c.ssn, c.dob, c.city, c.state, c.country, c.risk_segment,
       coalesce(o.accounts, 0) AS account_count, coalesce(o.active, 0) AS active_account_count,
       coalesce(m.txns, 0) AS total_txn_count, m.total AS total_txn_amount,
       coalesce(m.flagged, 0) AS flagged_txn_count, m.last_at AS last_txn_at
FROM c LEFT JOIN owned o USING (customer_id) LEFT JOIN moved m USING (customer_id)
