-- Stage outcomes of a blocking run: silver fails when any required column is
-- NULL or any check breaks, and every later stage is then skipped.
{{silver}},
blocked AS (
  SELECT (SELECT count(*) FROM c WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL
            OR ssn IS NULL OR dob IS NULL OR dob >= CAST(CAST('{{as_of}}' AS TIMESTAMP) AS DATE))
       + (SELECT count(*) FROM a WHERE customer_id IS NULL OR account_type IS NULL
            OR open_date IS NULL OR status IS NULL OR status NOT IN ('ACTIVE', 'DORMANT', 'CLOSED'))
       + (SELECT count(*) FROM t WHERE account_id IS NULL OR txn_timestamp IS NULL
            OR amount IS NULL OR currency IS NULL OR amount <= 0) > 0 AS b)
SELECT stage, CASE WHEN pos < 3 THEN 'SUCCEEDED'
                   WHEN pos = 3 THEN CASE WHEN b THEN 'FAILED' ELSE 'SUCCEEDED' END
                   ELSE CASE WHEN b THEN 'SKIPPED' ELSE 'SUCCEEDED' END END AS status
FROM (VALUES ('setup', 1), ('bronze', 2), ('silver', 3), ('gold', 4), ('governance', 5),
             ('quality', 6), ('observe', 7)) s(stage, pos), blocked
