-- The ten pages of the same site whose readers are most like those of each page.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT DISTINCT h.host, h.path, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
  WHERE type = 'browser' AND host IS NOT NULL AND path IS NOT NULL
),
n AS (SELECT host, path, COUNT(*) AS readers FROM v GROUP BY host, path),
b AS (
  SELECT x.host, x.path, y.path AS related_path, COUNT(*) AS shared
  FROM v x JOIN v y ON x.host = y.host AND x.visitor = y.visitor AND x.path <> y.path GROUP BY ALL
),
s AS (
  SELECT b.*, shared / (p.readers + q.readers - shared) AS similarity
  FROM b JOIN n p ON b.host = p.host AND b.path = p.path JOIN n q ON b.host = q.host AND b.related_path = q.path
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY host, path ORDER BY similarity DESC, related_path) AS rank FROM s)
SELECT host, path, rank, related_path, shared, similarity FROM r WHERE rank <= 10
