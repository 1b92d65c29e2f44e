SELECT g.*, count(DISTINCT d.event_id) AS uses, count(DISTINCT e.user_identity.email) AS principals,
       max(e.event_time) AS last_used_at
FROM (SELECT DISTINCT grantee, privilege_type, table_catalog, table_schema, table_name FROM privilege_grants) g
LEFT JOIN access_decisions d
  ON d.grantee = g.grantee AND d.privilege_type = g.privilege_type AND d.table_catalog = g.table_catalog
 AND d.table_schema IS NOT DISTINCT FROM g.table_schema AND d.table_name IS NOT DISTINCT FROM g.table_name
LEFT JOIN audit_events e ON e.event_id = d.event_id
GROUP BY ALL
