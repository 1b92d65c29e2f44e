-- Conformed transactions built from each id's latest arrival only.
SELECT transaction_id, account_id, txn_timestamp,
       CAST(round(amount, 2) AS DECIMAL(12,2)) AS amount, currency, merchant, txn_type, channel,
       country,
       country <> 'USA' AS is_foreign,
       amount > 3000 AS is_high_value,
       amount > 3000 OR (country <> 'USA' AND amount > 1000) AS is_flagged,
       CASE WHEN amount > 3000 AND country <> 'USA' THEN 'High value + foreign country'
            WHEN amount > 3000 THEN 'High value transaction'
            WHEN country <> 'USA' AND amount > 1000 THEN 'Elevated foreign transaction' END
         AS flagged_reason,
       CAST('{{as_of}}' AS TIMESTAMP) AS _ingested_at
FROM ({{latest_transaction_arrivals}}) l
