-- The three conformed silver tables as named subqueries.
WITH c AS ({{conformed_customers}}),
     a AS ({{conformed_accounts}}),
     t AS ({{conformed_transactions}})
