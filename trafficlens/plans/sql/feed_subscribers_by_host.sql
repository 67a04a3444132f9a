-- Subscriber-weighted feed readership per site.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
)
SELECT host, CAST(SUM(m) AS BIGINT) AS subscribers
FROM (SELECT host, visitor, MAX(mult) AS m FROM v WHERE type = 'feed' AND host IS NOT NULL GROUP BY 1, 2)
GROUP BY host
