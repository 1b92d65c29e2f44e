-- Silver after quarantine: conformed rows that break no required-column or
-- value rule.
WITH cq AS ({{conformed_customers}}),
     aq AS ({{conformed_accounts}}),
     tq AS ({{conformed_transactions}}),
     c AS (SELECT * FROM cq WHERE first_name IS NOT NULL AND last_name IS NOT NULL
             AND email IS NOT NULL AND ssn IS NOT NULL AND dob IS NOT NULL
             AND dob < CAST(CAST('{{as_of}}' AS TIMESTAMP) AS DATE)),
     a AS (SELECT * FROM aq WHERE customer_id IS NOT NULL AND account_type IS NOT NULL
             AND open_date IS NOT NULL AND status IN ('ACTIVE', 'DORMANT', 'CLOSED')),
     t AS (SELECT * FROM tq WHERE account_id IS NOT NULL AND txn_timestamp IS NOT NULL
             AND amount > 0 AND currency IS NOT NULL)
