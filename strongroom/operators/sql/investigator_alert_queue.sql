SELECT customer_id, max(risk_segment) AS risk_segment, count(*) AS alert_count,
       CAST(sum(amount) AS DECIMAL(23,2)) AS alert_amount,
       min(txn_timestamp) AS first_alert_at, max(txn_timestamp) AS last_alert_at,
       list_sort(list_distinct(list(flagged_reason) FILTER (flagged_reason IS NOT NULL))) AS reasons
FROM ({{fraud_alerts}}) f
GROUP BY customer_id
