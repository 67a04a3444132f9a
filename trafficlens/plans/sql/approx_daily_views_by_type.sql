-- Views per type and day.
SELECT type, date, CAST(COUNT(*) AS DOUBLE) AS views FROM page_hits GROUP BY type, date
