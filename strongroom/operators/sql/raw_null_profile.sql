SELECT 'customers_raw' AS table_name, k AS column_name, n AS row_count, v AS null_count FROM (
  SELECT unnest(['customer_id','first_name','last_name','email','phone','ssn','dob','address','city',
                 'state','zip','country','risk_segment','created_at']) AS k,
         count(*) AS n,
         unnest([count(*) - count(customer_id), count(*) - count(first_name),
                 count(*) - count(last_name), count(*) - count(email), count(*) - count(phone),
                 count(*) - count(ssn), count(*) - count(dob), count(*) - count(address),
                 count(*) - count(city), count(*) - count(state), count(*) - count(zip),
                 count(*) - count(country), count(*) - count(risk_segment),
                 count(*) - count(created_at)]) AS v
  FROM customers_raw)
UNION ALL
SELECT 'accounts_raw', k, n, v FROM (
  SELECT unnest(['account_id','customer_id','account_type','open_date','status','branch_country']) AS k,
         count(*) AS n,
         unnest([count(*) - count(account_id), count(*) - count(customer_id),
                 count(*) - count(account_type), count(*) - count(open_date),
                 count(*) - count(status), count(*) - count(branch_country)]) AS v
  FROM accounts_raw)
UNION ALL
SELECT 'transactions_raw', k, n, v FROM (
  SELECT unnest(['transaction_id','account_id','txn_timestamp','amount','currency','merchant',
                 'txn_type','channel','country','received_at']) AS k,
         count(*) AS n,
         unnest([count(*) - count(transaction_id), count(*) - count(account_id),
                 count(*) - count(txn_timestamp), count(*) - count(amount),
                 count(*) - count(currency), count(*) - count(merchant), count(*) - count(txn_type),
                 count(*) - count(channel), count(*) - count(country),
                 count(*) - count(received_at)]) AS v
  FROM transactions_raw)
