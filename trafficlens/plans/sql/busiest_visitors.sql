-- The ten visitors with the most views per type.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
),
pv AS (SELECT type, visitor, COUNT(*) AS views, MAX(mult) AS max_mult FROM v GROUP BY type, visitor),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY type ORDER BY views DESC, visitor ASC) AS rank FROM pv)
SELECT type, CAST(rank AS INTEGER) AS rank, visitor, views, CAST(max_mult AS INTEGER) AS max_mult FROM r WHERE rank <= 10
