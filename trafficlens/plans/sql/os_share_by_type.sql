-- Views per operating system within each type, with the share of the type's views.
SELECT type, os, COUNT(*) AS views,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY type) AS share
FROM page_hits GROUP BY type, os
