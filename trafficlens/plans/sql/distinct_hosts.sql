-- Every non-empty site, numbered in ascending order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY host) AS INTEGER) AS rank, host
FROM (SELECT DISTINCT host FROM page_hits WHERE host IS NOT NULL AND host <> '')
