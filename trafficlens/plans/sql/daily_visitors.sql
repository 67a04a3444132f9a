-- Weighted unique visitors per type and day.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
)
SELECT type, date, CAST(SUM(m) AS BIGINT) AS visitors
FROM (SELECT type, date, visitor, MAX(mult) AS m FROM v WHERE type IS NOT NULL GROUP BY type, date, visitor)
GROUP BY type, date
