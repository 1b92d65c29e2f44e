SELECT CAST(txn_timestamp AS DATE) AS txn_date, count(*) AS total_rows,
       count(*) FILTER (date_diff('microsecond', txn_timestamp, received_at) > 3600000000) AS late_rows,
       CAST(floor(max(date_diff('microsecond', txn_timestamp, received_at)) / 1000000.0) AS BIGINT)
         AS max_lag_seconds
FROM transactions_raw WHERE txn_timestamp IS NOT NULL
GROUP BY 1
