-- Categories by content, then by name, each with its sensitivity where a column has none.
WITH cur AS ({{current_tags}}),
tagged AS (SELECT catalog_name, schema_name, table_name, column_name, tag_name, tag_value FROM cur WHERE column_name IS NOT NULL),
free AS (
  SELECT table_catalog, table_schema, table_name, column_name FROM catalog_columns k
  WHERE NOT EXISTS (SELECT 1 FROM tagged g WHERE g.tag_name = 'pii_category' AND g.catalog_name = k.table_catalog
    AND g.schema_name = k.table_schema AND g.table_name = k.table_name AND g.column_name = k.column_name)),
by_content AS (
  SELECT f.*, d.category FROM free f JOIN ({{discover_pii_columns}}) d USING (table_name, column_name)
  WHERE f.table_catalog = 'corebank' AND f.table_schema = 'bronze' AND d.matches > d.filled / 2.0),
by_name AS (
  SELECT f.*, f.column_name AS category FROM free f ANTI JOIN by_content USING (table_catalog, table_schema, table_name, column_name)
  WHERE f.column_name IN (
    SELECT g.tag_value FROM tagged g JOIN catalog_columns k ON g.catalog_name = k.table_catalog AND g.schema_name = k.table_schema
      AND g.table_name = k.table_name AND g.column_name = k.column_name WHERE g.tag_name = 'pii_category'
    UNION SELECT category FROM by_content)),
new AS (SELECT * FROM by_content UNION ALL SELECT * FROM by_name),
rated AS (
  SELECT n.*, CASE WHEN category = 'ssn' THEN 'restricted' WHEN category IN ('email', 'phone', 'dob') THEN 'confidential' END AS level
  FROM new n WHERE NOT EXISTS (SELECT 1 FROM tagged g WHERE g.tag_name = 'sensitivity' AND g.catalog_name = n.table_catalog
    AND g.schema_name = n.table_schema AND g.table_name = n.table_name AND g.column_name = n.column_name))
SELECT table_catalog AS catalog_name, table_schema AS schema_name, table_name, column_name, 'pii_category' AS tag_name,
       category AS tag_value, TIMESTAMP '{{as_of}}' AS set_at FROM new
UNION ALL
SELECT table_catalog, table_schema, table_name, column_name, 'sensitivity', level, TIMESTAMP '{{as_of}}' FROM rated WHERE level IS NOT NULL
