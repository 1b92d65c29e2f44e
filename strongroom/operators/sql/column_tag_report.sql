SELECT catalog_name, schema_name, table_name, column_name, tag_name, tag_value
FROM ({{current_tags}}) t
WHERE catalog_name = 'corebank' AND column_name IS NOT NULL
ORDER BY table_name, column_name, tag_name
