-- Daily weighted visitors per site and type.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
)
SELECT host, type, date, CAST(SUM(m) AS BIGINT) AS visitors
FROM (SELECT host, type, date, visitor, MAX(mult) AS m FROM v GROUP BY host, type, date, visitor)
GROUP BY host, type, date
