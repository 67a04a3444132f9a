-- Top ten operating systems by views, with Others.
WITH counts AS (
  SELECT os AS value, COUNT(*) AS count FROM page_hits
  WHERE os IS NOT NULL GROUP BY 1
),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY count DESC, value ASC) AS rn FROM counts),
top AS (
  SELECT CAST(rn AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count FROM ranked WHERE rn <= 10
  UNION ALL
  SELECT 11, NULL, CAST(SUM(count) AS BIGINT) FROM ranked WHERE rn > 10 HAVING SUM(count) > 0
)
SELECT rank, value, count FROM top
