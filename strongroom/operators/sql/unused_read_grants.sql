{{readable_tables}}
SELECT * FROM access x
WHERE NOT EXISTS (
  SELECT 1 FROM audit_events e
  WHERE e.user_identity.email = x.principal AND e.status_code = 200
    AND e.request_params['full_name_arg'] = x.table_catalog || '.' || x.table_schema || '.' || x.table_name)
