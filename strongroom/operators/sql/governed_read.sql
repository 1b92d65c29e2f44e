-- Customer 360 for a caller who is both an analyst and a fraud investigator: only customers
-- with flagged transactions, each text column under its latest mask.
WITH rows AS ({{customer_360}}),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY set_at DESC) AS rn FROM mask_policies
    WHERE table_catalog = 'corebank' AND table_schema = 'gold' AND table_name = 'customer_360')
  WHERE rn = 1 AND mask_prefix IS NOT NULL
    AND NOT list_has_any(coalesce(exempt_groups, []), ['analysts', 'fraud_investigators'])),
m AS (SELECT max(mask_prefix) FILTER (column_name = 'ssn') AS ssn, max(keep_last) FILTER (column_name = 'ssn') AS ssn_last,
             max(mask_prefix) FILTER (column_name = 'phone') AS phone, max(keep_last) FILTER (column_name = 'phone') AS phone_last,
             max(mask_prefix) FILTER (column_name = 'email') AS email, max(keep_after) FILTER (column_name = 'email') AS email_after
      FROM cur)
SELECT rows.* REPLACE (
  m.ssn || right(rows.ssn, m.ssn_last) AS ssn, m.phone || right(rows.phone, m.phone_last) AS phone,
  CASE WHEN contains(rows.email, m.email_after) THEN m.email || split_part(rows.email, m.email_after, 2) END AS email)
FROM rows, m WHERE flagged_txn_count > 0
