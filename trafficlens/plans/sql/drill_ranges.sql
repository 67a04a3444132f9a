-- Month ranges starting in 2024-12-15..2025-03-31 and days with visitors.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
),
busy AS (SELECT DISTINCT date FROM v WHERE date BETWEEN DATE '2024-12-15' AND DATE '2025-03-31' AND mult > 0),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-12-15', DATE '2025-04-01', INTERVAL 1 DAY) t(d))
SELECT 'month' AS kind, strftime(date, '%Y-%m') AS label, date AS start_date, CAST(last_day(date) AS DATE) AS end_date
FROM days WHERE day(date) = 1
UNION ALL
SELECT 'day', strftime(date, '%Y-%m-%d'), date, date FROM busy
