-- Headline figures: browser and bot totals, feed daily average, with comma labels.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
),
daily AS (
  SELECT type, date, SUM(m) AS visitors
  FROM (SELECT type, date, visitor, MAX(mult) AS m FROM v GROUP BY type, date, visitor)
  GROUP BY type, date
),
avg_daily AS (SELECT type, CAST(FLOOR(AVG(visitors) + 0.5) AS BIGINT) AS per_day FROM daily GROUP BY type),
totals AS (
  SELECT type, CAST(SUM(m) AS BIGINT) AS visitors
  FROM (SELECT type, visitor, MAX(mult) AS m FROM v GROUP BY type, visitor) GROUP BY type
),
fig AS (
  SELECT t.type, CASE WHEN t.type = 'feed' THEN a.per_day ELSE t.visitors END AS value
  FROM totals t LEFT JOIN avg_daily a ON t.type = a.type
  WHERE t.type IN ('browser', 'feed', 'bot')
)
SELECT
  CAST(CASE type WHEN 'browser' THEN 1 WHEN 'feed' THEN 2 ELSE 3 END AS INTEGER) AS position,
  type,
  CASE type WHEN 'browser' THEN 'Unique visitors' WHEN 'feed' THEN 'RSS Readers' ELSE 'Scrapers' END AS title,
  value,
  CASE WHEN type = 'feed' THEN '~' || format('{:,}', value) || ' / day' ELSE format('{:,}', value) END AS label
FROM fig
