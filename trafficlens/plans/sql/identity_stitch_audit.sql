-- Per day: views, re-attributed views, distinct visitors before and after stitching.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
)
SELECT date, COUNT(*) AS views, COUNT(*) FILTER (WHERE visitor <> uniq) AS restitched,
       COUNT(DISTINCT uniq) AS visitors_before, COUNT(DISTINCT visitor) AS visitors_after
FROM v GROUP BY date
