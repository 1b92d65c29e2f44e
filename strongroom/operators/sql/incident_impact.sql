-- Tables reached from the bad one by writes after their source went bad, and who used them since.
WITH RECURSIVE steps AS (
  SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst, event_time AS moment FROM lineage_events
  WHERE source_table_full_name IS NOT NULL AND event_time >= TIMESTAMP '2025-10-01'),
reach AS (
  SELECT 'corebank.silver.transactions' AS name, TIMESTAMP '2025-10-01' AS moment
  UNION
  SELECT s.dst, min(s.moment) FROM reach r JOIN steps s ON s.src = r.name AND s.moment >= r.moment GROUP BY s.dst, r.name, r.moment),
hit AS (SELECT name, min(moment) AS affected_at FROM reach GROUP BY name),
uses AS (
  SELECT h.name, e.event_id, e.user_identity.email AS email FROM hit h JOIN audit_events e
    ON e.request_params['full_name_arg'] = h.name AND e.status_code = 200 AND e.event_time >= h.affected_at)
SELECT name AS table_full_name, affected_at, count(DISTINCT event_id) AS uses,
       coalesce(list_sort(list(DISTINCT email) FILTER (email IS NOT NULL)), []) AS users
FROM hit LEFT JOIN uses USING (name) GROUP BY ALL
