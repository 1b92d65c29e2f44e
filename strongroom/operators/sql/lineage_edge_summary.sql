SELECT source_table_full_name, source_type, target_table_full_name, target_type, target_table_catalog,
       count(*) AS observations, count(DISTINCT entity_run_id) AS runs,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM lineage_events GROUP BY ALL
