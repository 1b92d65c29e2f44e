WITH t AS ({{conformed_transactions}}),
m AS (SELECT merchant, count(*) AS n FROM t WHERE merchant IS NOT NULL GROUP BY merchant),
tot AS (SELECT sum(n) AS total FROM m)
SELECT merchant, CAST(n AS DOUBLE) AS est_rows, n / total AS share
FROM m, tot WHERE n >= 0.01 * total
