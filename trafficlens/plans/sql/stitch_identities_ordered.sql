-- Each view with its visitor revised only by confirmations that arrived at or after it.
WITH conf AS (SELECT cookie, MAX(seq) AS last_seq FROM cookie_confirmations GROUP BY cookie)
SELECT h.seq, h.set_cookie, h.uniq,
       CASE WHEN c.last_seq >= h.seq THEN h.set_cookie ELSE h.uniq END AS visitor
FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
