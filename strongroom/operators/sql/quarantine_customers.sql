WITH c AS ({{conformed_customers}})
SELECT customer_id, email, ssn, dob, v AS violations FROM (
  SELECT *, list_filter([
      CASE WHEN first_name IS NULL THEN 'first_name' END,
      CASE WHEN last_name IS NULL THEN 'last_name' END,
      CASE WHEN email IS NULL THEN 'email' END,
      CASE WHEN ssn IS NULL THEN 'ssn' END,
      CASE WHEN dob IS NULL THEN 'dob' END,
      CASE WHEN dob >= CAST(CAST('{{as_of}}' AS TIMESTAMP) AS DATE) THEN 'dob_before_today' END],
    lambda x: x IS NOT NULL) AS v FROM c) q
WHERE len(v) > 0
