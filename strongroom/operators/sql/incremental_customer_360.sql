-- Customer 360 on silver tables that hold each transaction once, as it last arrived.
WITH c AS ({{conformed_customers}}),
     a AS ({{conformed_accounts}}),
     t AS ({{conformed_latest_transactions}}), {{customer_360_of_silver}}
