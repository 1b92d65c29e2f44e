SELECT DISTINCT grantee, privilege_type, table_schema, table_name FROM (
  SELECT grantee, privilege_type, table_schema, table_name FROM privilege_grants
  WHERE table_catalog = 'corebank' AND table_schema IS NOT NULL AND table_name IS NOT NULL
  UNION ALL
  SELECT g.grantee, g.privilege_type, g.table_schema, t.table_name
  FROM privilege_grants g
  JOIN (SELECT DISTINCT table_catalog, table_schema, table_name FROM catalog_columns) t
    ON t.table_catalog = g.table_catalog AND t.table_schema = g.table_schema
  WHERE g.table_catalog = 'corebank' AND g.table_schema IS NOT NULL AND g.table_name IS NULL) x
ORDER BY table_schema, table_name, grantee
