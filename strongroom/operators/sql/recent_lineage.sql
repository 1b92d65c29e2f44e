SELECT source_table_full_name, target_table_full_name, source_type, target_type, event_time
FROM lineage_events WHERE target_table_catalog = 'corebank'
ORDER BY event_time DESC, source_table_full_name ASC NULLS FIRST, target_table_full_name ASC NULLS FIRST,
         source_type ASC NULLS FIRST, target_type ASC NULLS FIRST
LIMIT 200
