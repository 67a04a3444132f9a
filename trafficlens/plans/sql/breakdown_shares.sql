-- Agents by views with Others, shares and labels.
WITH counts AS (
  SELECT agent AS value, COUNT(*) AS count FROM page_hits
  WHERE agent IS NOT NULL GROUP BY 1
),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY count DESC, value ASC) AS rn FROM counts),
top AS (
  SELECT CAST(rn AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count FROM ranked WHERE rn <= 10
  UNION ALL
  SELECT 11, NULL, CAST(SUM(count) AS BIGINT) FROM ranked WHERE rn > 10 HAVING SUM(count) > 0
),
shared AS (
  SELECT *, count * 100.0 / CASE WHEN SUM(count) OVER () = 0 THEN 1 ELSE SUM(count) OVER () END AS share FROM top
)
SELECT rank, value, count, share, CASE WHEN share < 2 THEN printf('%.1f%%', round(share * 10) / 10) ELSE printf('%.0f%%', share) END AS label FROM shared WHERE count > 0
