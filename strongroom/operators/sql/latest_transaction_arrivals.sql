-- One row per transaction id: its latest arrival, ties broken by the
-- remaining columns ascending with NULLs first.
SELECT transaction_id, account_id, txn_timestamp, amount, currency, merchant, txn_type, channel,
       country, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC NULLS LAST, account_id ASC NULLS FIRST, txn_timestamp ASC NULLS FIRST,
             amount ASC NULLS FIRST, currency ASC NULLS FIRST, merchant ASC NULLS FIRST,
             txn_type ASC NULLS FIRST, channel ASC NULLS FIRST, country ASC NULLS FIRST) AS rn
  FROM transactions_raw WHERE transaction_id IS NOT NULL) x
WHERE rn = 1
