WITH RECURSIVE edges AS (
  SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst FROM lineage_events
  WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL),
n AS (SELECT count(*) AS nodes FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
r(up, down, hops) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT r.up, e.dst, r.hops + 1 FROM r JOIN edges e ON e.src = r.down, n WHERE r.hops < n.nodes)
SELECT up AS upstream, down AS downstream, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY 1, 2
