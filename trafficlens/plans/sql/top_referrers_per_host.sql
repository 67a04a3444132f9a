-- Each site's top ten referring domains of browser views, with Others.
WITH counts AS (
  SELECT host, ref_domain AS value, COUNT(*) AS count FROM page_hits
  WHERE type = 'browser' AND host IS NOT NULL AND ref_domain IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY host ORDER BY count DESC, value ASC) AS rn FROM counts)
SELECT host, CAST(rn AS INTEGER) AS rank, value, count FROM ranked WHERE rn <= 10
UNION ALL
SELECT host, 11, NULL, CAST(SUM(count) AS BIGINT) FROM ranked WHERE rn > 10 GROUP BY host HAVING SUM(count) > 0
