-- browser agents by weighted visitors with Others and shares.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
),
pv AS (SELECT visitor, MIN(agent) AS value, MAX(mult) AS m FROM v WHERE type = 'browser' GROUP BY visitor),
counts AS (SELECT value, CAST(SUM(m) AS BIGINT) AS count FROM pv WHERE value IS NOT NULL GROUP BY value),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY count DESC, value ASC) AS rn FROM counts),
top AS (
  SELECT CAST(rn AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count FROM ranked WHERE rn <= 10
  UNION ALL
  SELECT 11, NULL, CAST(SUM(count) AS BIGINT) FROM ranked WHERE rn > 10 HAVING SUM(count) > 0
),
shared AS (
  SELECT *, count * 100.0 / CASE WHEN SUM(count) OVER () = 0 THEN 1 ELSE SUM(count) OVER () END AS share FROM top
)
SELECT rank, value, count, share, CASE WHEN share < 2 THEN printf('%.1f%%', round(share * 10) / 10) ELSE printf('%.0f%%', share) END AS label FROM shared
