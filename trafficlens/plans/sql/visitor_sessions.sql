-- Visits of each reader: a pause of over 30 minutes starts a new one.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
  WHERE type = 'browser'
),
t AS (SELECT visitor, seq, path, CAST(date || ' ' || time AS TIMESTAMP) AS moment FROM v),
g AS (
  SELECT *, CASE WHEN moment - LAG(moment) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM t WINDOW w AS (PARTITION BY visitor ORDER BY moment, seq, path NULLS LAST)
),
n AS (
  SELECT *, SUM(starts) OVER (PARTITION BY visitor ORDER BY moment, seq, path NULLS LAST ROWS UNBOUNDED PRECEDING) AS visit FROM g
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY visitor, visit ORDER BY moment, seq, path NULLS LAST) AS i,
    COUNT(*) OVER (PARTITION BY visitor, visit) AS views
  FROM n
)
SELECT visitor, MIN(moment) AS started_at, MAX(moment) AS ended_at, MAX(views) AS views,
  MAX(CASE WHEN i = 1 THEN path END) AS entry_path, MAX(CASE WHEN i = views THEN path END) AS exit_path
FROM r GROUP BY visitor, visit
