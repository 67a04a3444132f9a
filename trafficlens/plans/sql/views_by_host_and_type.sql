-- Views per site and type with the share of the site's views.
SELECT host, type, COUNT(*) AS views,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY host) AS share
FROM page_hits GROUP BY host, type
