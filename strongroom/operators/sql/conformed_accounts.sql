-- Silver accounts: latest open_date per id (NULL loses), ties broken by the
-- remaining columns ascending with NULLs first; values unchanged.
SELECT account_id, customer_id, account_type, open_date, status, branch_country,
       CAST('{{as_of}}' AS TIMESTAMP) AS _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY account_id
    ORDER BY open_date DESC NULLS LAST, customer_id ASC NULLS FIRST, account_type ASC NULLS FIRST,
             status ASC NULLS FIRST, branch_country ASC NULLS FIRST) AS rn
  FROM accounts_raw WHERE account_id IS NOT NULL) x
WHERE rn = 1
