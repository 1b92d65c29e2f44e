{{classified_columns}}
SELECT table_catalog, table_schema, table_name, column_name, column_name AS suggested_category
FROM classified
WHERE pii_category IS NULL
  AND column_name IN (SELECT pii_category FROM classified WHERE pii_category IS NOT NULL)
