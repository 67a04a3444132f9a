-- Readers and their views by the referring site of the first view.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
  WHERE type = 'browser'
),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY visitor ORDER BY date, time, seq, ref_domain NULLS LAST) AS i FROM v
),
p AS (
  SELECT visitor, MAX(CASE WHEN i = 1 THEN ref_domain END) AS ref_domain, MAX(date) > MIN(date) AS back, COUNT(*) AS views
  FROM o GROUP BY visitor
)
SELECT ref_domain, COUNT(*) AS visitors, COUNT(*) FILTER (back) AS returned, CAST(SUM(views) AS BIGINT) AS views
FROM p GROUP BY ref_domain
