{{identifier_links}}
SELECT DISTINCT x.customer_id AS customer_id_a, y.customer_id AS customer_id_b, x.kind AS shared
FROM links x JOIN links y ON x.kind = y.kind AND x.value = y.value AND x.customer_id < y.customer_id
