-- The role matrix against the distinct grants on the catalog, matched level by level.
WITH intended AS (
  SELECT grantee, privilege_type, 'corebank' AS table_catalog, table_schema, table_name FROM (VALUES
    ('data_engineers', 'USE CATALOG', NULL, NULL), ('compliance_officers', 'USE CATALOG', NULL, NULL),
    ('analysts', 'USE CATALOG', NULL, NULL), ('fraud_investigators', 'USE CATALOG', NULL, NULL),
    ('data_engineers', 'ALL PRIVILEGES', 'bronze', NULL), ('data_engineers', 'ALL PRIVILEGES', 'silver', NULL),
    ('data_engineers', 'ALL PRIVILEGES', 'gold', NULL), ('data_engineers', 'ALL PRIVILEGES', 'governance', NULL),
    ('compliance_officers', 'USE SCHEMA', 'silver', NULL), ('compliance_officers', 'SELECT', 'silver', NULL),
    ('compliance_officers', 'USE SCHEMA', 'gold', NULL), ('compliance_officers', 'SELECT', 'gold', NULL),
    ('compliance_officers', 'USE SCHEMA', 'governance', NULL),
    ('analysts', 'USE SCHEMA', 'gold', NULL), ('fraud_investigators', 'USE SCHEMA', 'gold', NULL),
    ('analysts', 'SELECT', 'gold', 'customer_360'), ('analysts', 'SELECT', 'gold', 'monthly_transaction_summary'),
    ('fraud_investigators', 'SELECT', 'gold', 'customer_360'),
    ('fraud_investigators', 'SELECT', 'gold', 'monthly_transaction_summary'),
    ('fraud_investigators', 'SELECT', 'gold', 'fraud_alerts')) v(grantee, privilege_type, table_schema, table_name)),
present AS (SELECT DISTINCT * FROM privilege_grants WHERE table_catalog = 'corebank')
SELECT *, 'keep' AS action FROM (SELECT * FROM intended INTERSECT SELECT * FROM present)
UNION ALL SELECT *, 'grant' FROM (SELECT * FROM intended EXCEPT SELECT * FROM present)
UNION ALL SELECT *, 'revoke' FROM (SELECT * FROM present EXCEPT SELECT * FROM intended)
