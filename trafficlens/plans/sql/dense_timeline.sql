-- Gap-free daily weighted visitors per type from 2024-12-15 to 2025-03-31, today 2025-03-15.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
),
daily AS (
  SELECT type, date, SUM(m) AS visitors
  FROM (SELECT type, date, visitor, MAX(mult) AS m FROM v
        WHERE date BETWEEN DATE '2024-12-15' AND DATE '2025-03-31' GROUP BY 1, 2, 3)
  GROUP BY type, date
),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-12-15', DATE '2025-04-01', INTERVAL 1 DAY) t(d)),
types AS (SELECT DISTINCT type FROM daily)
SELECT t.type, d.date, CAST(COALESCE(daily.visitors, 0) AS BIGINT) AS visitors, d.date = DATE '2025-03-15' AS is_today
FROM types t CROSS JOIN days d LEFT JOIN daily ON daily.type = t.type AND daily.date = d.date
