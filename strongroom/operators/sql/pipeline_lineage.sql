-- The fourteen table edges one pipeline run records: bronze to silver, silver
-- to the three marts and to the quality results, each observed once.
SELECT 'corebank.' || src AS source_table_full_name, 'TABLE' AS source_type,
       'corebank.' || dst AS target_table_full_name, 'TABLE' AS target_type,
       'corebank' AS target_table_catalog, CAST(1 AS BIGINT) AS observations, CAST(1 AS BIGINT) AS runs
FROM (VALUES
  ('bronze.customers_raw', 'silver.customers'),
  ('bronze.accounts_raw', 'silver.accounts'),
  ('bronze.transactions_raw', 'silver.transactions'),
  ('silver.customers', 'gold.customer_360'),
  ('silver.accounts', 'gold.customer_360'),
  ('silver.transactions', 'gold.customer_360'),
  ('silver.accounts', 'gold.monthly_transaction_summary'),
  ('silver.transactions', 'gold.monthly_transaction_summary'),
  ('silver.customers', 'gold.fraud_alerts'),
  ('silver.accounts', 'gold.fraud_alerts'),
  ('silver.transactions', 'gold.fraud_alerts'),
  ('silver.customers', 'governance.dq_results'),
  ('silver.accounts', 'governance.dq_results'),
  ('silver.transactions', 'governance.dq_results')) e(src, dst)
