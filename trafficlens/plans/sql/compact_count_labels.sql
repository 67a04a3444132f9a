-- Views per path with a short count label.
WITH c AS (SELECT path, COUNT(*) AS count FROM page_hits WHERE path IS NOT NULL GROUP BY path)
SELECT path, count, CASE
  WHEN count >= 10000000 THEN printf('%.0f', count / 1e6) || 'M'
  WHEN count >= 1000000 THEN replace(printf('%.1f', count / 1e6) || 'M', '.0M', 'M')
  WHEN count >= 10000 THEN printf('%.0f', count / 1e3) || 'K'
  WHEN count >= 1000 THEN replace(printf('%.1f', count / 1e3) || 'K', '.0K', 'K')
  ELSE CAST(count AS VARCHAR) END AS label
FROM c
