-- Browser paths outside the top ten by views.
WITH counts AS (
  SELECT path AS value, COUNT(*) AS count FROM page_hits
  WHERE type = 'browser' AND path IS NOT NULL GROUP BY 1
),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY count DESC, value ASC) AS rn FROM counts)
SELECT value AS path, count AS views FROM ranked WHERE rn > 10
