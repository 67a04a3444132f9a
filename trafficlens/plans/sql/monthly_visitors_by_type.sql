-- Weighted unique visitors per type and calendar month.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
)
SELECT type, month, CAST(SUM(m) AS BIGINT) AS visitors
FROM (SELECT type, strftime(date, '%Y-%m') AS month, visitor, MAX(mult) AS m FROM v GROUP BY 1, 2, 3)
GROUP BY type, month
