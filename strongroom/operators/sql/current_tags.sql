-- The latest value per tag; ties broken by the value ascending.
SELECT catalog_name, schema_name, table_name, column_name, tag_name, tag_value, set_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY catalog_name, schema_name, table_name, column_name, tag_name
    ORDER BY set_at DESC NULLS LAST, tag_value ASC NULLS FIRST) AS rn
  FROM object_tags) x
WHERE rn = 1
