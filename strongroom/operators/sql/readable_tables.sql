-- Principal and table pairs with USE CATALOG on the catalog, USE SCHEMA on the
-- schema (or catalog) and SELECT on the table (or schema or catalog), where a
-- principal holds its own grants and its groups' grants.
WITH grp AS (SELECT DISTINCT group_name FROM group_members),
held0 AS (
  SELECT m.principal, g.privilege_type, g.table_catalog, g.table_schema, g.table_name
  FROM privilege_grants g JOIN group_members m ON m.group_name = g.grantee
  UNION
  SELECT g.grantee, g.privilege_type, g.table_catalog, g.table_schema, g.table_name
  FROM privilege_grants g WHERE g.grantee NOT IN (SELECT group_name FROM grp)),
held AS (
  SELECT principal, p AS privilege_type, table_catalog, table_schema, table_name
  FROM held0, unnest(CASE WHEN privilege_type = 'ALL PRIVILEGES'
                          THEN ['USE CATALOG', 'USE SCHEMA', 'SELECT']
                          ELSE [privilege_type] END) u(p)),
tabs AS (SELECT DISTINCT table_catalog, table_schema, table_name FROM catalog_columns),
access AS (
  SELECT DISTINCT h.principal, t.table_catalog, t.table_schema, t.table_name
  FROM tabs t JOIN held h ON h.table_catalog = t.table_catalog
  WHERE h.privilege_type = 'SELECT'
    AND (h.table_schema IS NULL OR h.table_schema = t.table_schema)
    AND (h.table_name IS NULL OR (h.table_schema = t.table_schema AND h.table_name = t.table_name))
    AND EXISTS (SELECT 1 FROM held u WHERE u.principal = h.principal AND u.privilege_type = 'USE CATALOG'
                AND u.table_catalog = t.table_catalog AND u.table_schema IS NULL AND u.table_name IS NULL)
    AND EXISTS (SELECT 1 FROM held s WHERE s.principal = h.principal AND s.privilege_type = 'USE SCHEMA'
                AND s.table_catalog = t.table_catalog AND s.table_name IS NULL
                AND (s.table_schema IS NULL OR s.table_schema = t.table_schema)))
