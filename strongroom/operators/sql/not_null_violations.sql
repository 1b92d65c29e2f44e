{{silver}}
SELECT 'customers' AS table_name, k AS column_name, v AS null_count FROM (
  SELECT unnest(['customer_id','first_name','last_name','email','ssn','dob']) AS k,
         unnest([count(*) FILTER (customer_id IS NULL), count(*) FILTER (first_name IS NULL),
                 count(*) FILTER (last_name IS NULL), count(*) FILTER (email IS NULL),
                 count(*) FILTER (ssn IS NULL), count(*) FILTER (dob IS NULL)]) AS v FROM c)
UNION ALL
SELECT 'accounts', k, v FROM (
  SELECT unnest(['account_id','customer_id','account_type','open_date','status']) AS k,
         unnest([count(*) FILTER (account_id IS NULL), count(*) FILTER (customer_id IS NULL),
                 count(*) FILTER (account_type IS NULL), count(*) FILTER (open_date IS NULL),
                 count(*) FILTER (status IS NULL)]) AS v FROM a)
UNION ALL
SELECT 'transactions', k, v FROM (
  SELECT unnest(['transaction_id','account_id','txn_timestamp','amount','currency']) AS k,
         unnest([count(*) FILTER (transaction_id IS NULL), count(*) FILTER (account_id IS NULL),
                 count(*) FILTER (txn_timestamp IS NULL), count(*) FILTER (amount IS NULL),
                 count(*) FILTER (currency IS NULL)]) AS v FROM t)
