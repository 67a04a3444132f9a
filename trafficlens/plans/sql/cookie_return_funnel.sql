-- Per month of first offer: cookies offered and cookies later confirmed.
WITH offered AS (SELECT set_cookie, MIN(date) AS d FROM page_hits WHERE set_cookie IS NOT NULL GROUP BY set_cookie),
conf AS (SELECT DISTINCT cookie FROM cookie_confirmations)
SELECT strftime(d, '%Y-%m') AS month, COUNT(*) AS offered, COUNT(c.cookie) AS confirmed
FROM offered o LEFT JOIN conf c ON o.set_cookie = c.cookie GROUP BY 1
