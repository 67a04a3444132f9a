-- Readers by first month, and how many were back so many months later.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
  WHERE type = 'browser'
),
m AS (SELECT DISTINCT visitor, date_trunc('month', date) AS month FROM v),
f AS (SELECT *, MIN(month) OVER (PARTITION BY visitor) AS first FROM m)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_later, COUNT(*) AS visitors
FROM f GROUP BY 1, 2
