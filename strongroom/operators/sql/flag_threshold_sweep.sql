-- The fraud rules under every pair of thresholds, on raw amounts.
WITH grid AS (
  SELECT h AS high, e AS elevated FROM (VALUES (2000), (3000), (5000)) hs(h),
                                      (VALUES (500), (1000), (2000)) es(e)),
r AS (
  SELECT g.high, g.elevated,
         t.amount > g.high OR (t.country <> 'USA' AND t.amount > g.elevated) AS flagged,
         CASE WHEN t.amount > g.high AND t.country <> 'USA' THEN 'both'
              WHEN t.amount > g.high THEN 'high'
              WHEN t.country <> 'USA' AND t.amount > g.elevated THEN 'elevated' END AS reason
  FROM grid g, transactions_raw t WHERE t.transaction_id IS NOT NULL)
SELECT CAST(high AS INTEGER) AS high, CAST(elevated AS INTEGER) AS elevated,
       count(*) FILTER (flagged) AS flagged, count(*) FILTER (reason = 'both') AS both,
       count(*) FILTER (reason = 'high') AS high_only,
       count(*) FILTER (reason = 'elevated') AS elevated_foreign
FROM r GROUP BY high, elevated
