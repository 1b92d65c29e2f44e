-- Every inventoried column with its category and sensitivity tags and the
-- tag maps of its table, schema and catalog.
WITH cur AS ({{current_tags}}),
col AS (
  SELECT catalog_name, schema_name, table_name, column_name,
         max(tag_value) FILTER (tag_name = 'pii_category') AS pii_category,
         max(tag_value) FILTER (tag_name = 'sensitivity') AS sensitivity
  FROM cur WHERE column_name IS NOT NULL GROUP BY ALL),
tt AS (SELECT catalog_name, schema_name, table_name, map_from_entries(list((tag_name, tag_value))) AS m
       FROM cur WHERE column_name IS NULL AND table_name IS NOT NULL AND schema_name IS NOT NULL
       GROUP BY ALL),
st AS (SELECT catalog_name, schema_name, map_from_entries(list((tag_name, tag_value))) AS m
       FROM cur WHERE column_name IS NULL AND table_name IS NULL AND schema_name IS NOT NULL
       GROUP BY ALL),
ct AS (SELECT catalog_name, map_from_entries(list((tag_name, tag_value))) AS m
       FROM cur WHERE column_name IS NULL AND table_name IS NULL AND schema_name IS NULL
       GROUP BY ALL),
classified AS (
  SELECT k.table_catalog, k.table_schema, k.table_name, k.column_name, col.pii_category,
         col.sensitivity,
         coalesce(tt.m, MAP {}::MAP(VARCHAR, VARCHAR)) AS table_tags,
         coalesce(st.m, MAP {}::MAP(VARCHAR, VARCHAR)) AS schema_tags,
         coalesce(ct.m, MAP {}::MAP(VARCHAR, VARCHAR)) AS catalog_tags
  FROM catalog_columns k
  LEFT JOIN col ON col.catalog_name = k.table_catalog AND col.schema_name = k.table_schema
       AND col.table_name = k.table_name AND col.column_name = k.column_name
  LEFT JOIN tt ON tt.catalog_name = k.table_catalog AND tt.schema_name = k.table_schema
       AND tt.table_name = k.table_name
  LEFT JOIN st ON st.catalog_name = k.table_catalog AND st.schema_name = k.table_schema
  LEFT JOIN ct ON ct.catalog_name = k.table_catalog)
