-- First and last day of the fact table.
SELECT COALESCE(MIN(date), DATE '2025-01-01') AS min_date, COALESCE(MAX(date), DATE '2025-12-31') AS max_date FROM page_hits
