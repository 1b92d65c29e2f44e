{{identifier_links}},
edges AS (
  SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
  FROM links x JOIN links y ON x.kind = y.kind AND x.value = y.value AND x.customer_id <> y.customer_id),
reach AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT a, a FROM edges
    UNION
    SELECT r.node, e.b FROM r JOIN edges e ON e.a = r.other)
  SELECT node, min(other) AS cluster_id FROM r GROUP BY node)
SELECT node AS customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reach
