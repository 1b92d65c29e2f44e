-- Silver customers: newest created_at per id (NULL loses), ties broken by the
-- remaining columns ascending with NULLs first; names trimmed, email trimmed
-- and lower-cased.
SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
       lower(trim(email)) AS email, phone, ssn, dob, address, city, state, zip, country,
       risk_segment, created_at, CAST('{{as_of}}' AS TIMESTAMP) AS _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_at DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
             email ASC NULLS FIRST, phone ASC NULLS FIRST, ssn ASC NULLS FIRST, dob ASC NULLS FIRST,
             address ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip ASC NULLS FIRST,
             country ASC NULLS FIRST, risk_segment ASC NULLS FIRST) AS rn
  FROM customers_raw WHERE customer_id IS NOT NULL) x
WHERE rn = 1
