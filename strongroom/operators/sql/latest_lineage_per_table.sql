SELECT target_table_full_name, max(event_time) AS last_written,
       arg_max(entity_run_id, (event_time, entity_run_id)) AS last_run_id,
       coalesce(list_sort(list_distinct(list(source_table_full_name)
                                        FILTER (source_table_full_name IS NOT NULL))), [])
         AS sources,
       count(*) AS edge_rows
FROM lineage_events WHERE target_table_full_name IS NOT NULL GROUP BY 1
