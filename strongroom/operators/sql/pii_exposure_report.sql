{{readable_tables}},
cls AS ({{classified_columns}} SELECT * FROM classified),
priv AS (SELECT principal,
                bool_or(group_name IN ('compliance_officers', 'data_engineers', 'admins')) AS privileged
         FROM group_members GROUP BY principal)
SELECT a.principal, k.table_catalog, k.table_schema, k.table_name, k.column_name, k.pii_category,
       k.sensitivity,
       NOT (k.table_catalog = 'corebank' AND k.table_schema = 'gold' AND k.table_name = 'customer_360'
            AND k.column_name IN ('ssn', 'email', 'phone') AND NOT coalesce(p.privileged, false))
         AS sees_clear
FROM access a
JOIN cls k ON k.table_catalog = a.table_catalog AND k.table_schema = a.table_schema
     AND k.table_name = a.table_name
LEFT JOIN priv p ON p.principal = a.principal
WHERE k.pii_category IS NOT NULL
