SELECT CAST(row_number() OVER (ORDER BY flagged_amount DESC, merchant ASC) AS INTEGER) AS rank,
       merchant, flagged_amount, alert_count
FROM (
  SELECT merchant, CAST(sum(amount) AS DECIMAL(23,2)) AS flagged_amount, count(*) AS alert_count
  FROM ({{fraud_alerts}}) f
  WHERE merchant IS NOT NULL AND amount IS NOT NULL GROUP BY merchant) m
ORDER BY flagged_amount DESC, merchant ASC
LIMIT 20
