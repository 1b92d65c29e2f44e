-- Every text value of the feeds, tested per category by its content.
WITH cells AS (
  SELECT 'customers_raw' AS table_name, column_name, v FROM (
    UNPIVOT (SELECT first_name, last_name, email, phone, ssn, address, city, state, zip, country, risk_segment FROM customers_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'accounts_raw', column_name, v FROM (
    UNPIVOT (SELECT account_type, status, branch_country FROM accounts_raw) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 'transactions_raw', column_name, v FROM (
    UNPIVOT (SELECT currency, merchant, txn_type, channel, country FROM transactions_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE v)),
counts AS (
  SELECT table_name, column_name, count(*) AS filled,
         count_if(regexp_full_match(trim(v, ' '), '[0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4}')) AS ssn,
         count_if(regexp_full_match(replace(replace(replace(replace(replace(v, '+', ''), '(', ''), ')', ''), '-', ''), ' ', ''), '1?[0-9]{10}')) AS phone,
         count_if(strpos(trim(v, ' '), ' ') = 0 AND strpos(substr(trim(v, ' '), 2), '@') > 0
                  AND strpos(list_last(string_split(v, '@')), '.') > 0) AS email
  FROM cells GROUP BY ALL),
found AS (SELECT table_name, column_name, category, matches, filled FROM (
  UNPIVOT counts ON ssn, phone, email INTO NAME category VALUE matches) WHERE matches > 0)
SELECT f.*, EXISTS (
  SELECT 1 FROM ({{current_tags}}) g
  WHERE g.catalog_name = 'corebank' AND g.schema_name = 'bronze' AND g.table_name = f.table_name
    AND g.column_name = f.column_name AND g.tag_name = 'pii_category' AND g.tag_value = f.category) AS tagged
FROM found f
