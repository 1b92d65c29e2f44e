{{identifier_links}}
SELECT * FROM (
  SELECT kind AS shared, value AS identifier, customer_id, count(*) OVER (PARTITION BY kind, value) AS holders FROM links)
WHERE holders > 1
