-- All plus one range per year of the table; years 2024..2024 selected.
WITH b AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM page_hits)
SELECT 'All' AS label, lo AS start_date, hi AS end_date, false AS selected FROM b
UNION ALL
SELECT lpad(CAST(y AS VARCHAR), 4, '0'), make_date(CAST(y AS INTEGER), 1, 1), make_date(CAST(y AS INTEGER), 12, 31), y BETWEEN 2024 AND 2024
FROM b, range(year(lo), year(hi) + 1) t(y)
