-- The fact table with each row's visitor id revised by the confirmations.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations)
SELECT h.event_id, h.date, h.host, h.path, h.type, h.agent, h.mult, h.set_cookie,
       CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS uniq, h.seq
FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
