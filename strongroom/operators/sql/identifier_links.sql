-- Usable identifiers per customer: nine-digit SSNs (digits only) and phones.
WITH c AS ({{conformed_customers}}),
links AS (
  SELECT DISTINCT customer_id, 'ssn' AS kind, regexp_replace(ssn, '[^0-9]', '', 'g') AS value
  FROM c WHERE length(regexp_replace(ssn, '[^0-9]', '', 'g')) = 9
  UNION
  SELECT DISTINCT customer_id, 'phone', phone FROM c WHERE phone IS NOT NULL)
