-- Where readers go next from each page; a pause of over 30 minutes ends a visit.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.host, h.path, h.seq, CAST(h.date || ' ' || h.time AS TIMESTAMP) AS moment,
    CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
  WHERE type = 'browser'
),
n AS (
  SELECT *, LEAD(moment) OVER w - moment <= INTERVAL 30 MINUTE AS goes_on, LEAD(host) OVER w AS nh, LEAD(path) OVER w AS np
  FROM v WINDOW w AS (PARTITION BY visitor ORDER BY moment, seq, path NULLS LAST, host NULLS LAST)
),
s AS (
  SELECT host, path, NOT COALESCE(goes_on, FALSE) AS is_exit,
    CASE WHEN goes_on THEN nh END AS next_host, CASE WHEN goes_on THEN np END AS next_path
  FROM n
),
f AS (SELECT host, path, is_exit, next_host, next_path, COUNT(*) AS views FROM s GROUP BY ALL)
SELECT *, views * 100 / SUM(views) OVER (PARTITION BY host, path) AS share FROM f
