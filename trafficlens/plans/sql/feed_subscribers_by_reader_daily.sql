-- Daily subscriber-weighted readers per feed reader.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
)
SELECT agent, date, CAST(SUM(m) AS BIGINT) AS subscribers
FROM (SELECT agent, date, visitor, MAX(mult) AS m FROM v WHERE type = 'feed' AND agent IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY agent, date
