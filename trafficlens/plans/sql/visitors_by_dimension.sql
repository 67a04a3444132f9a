-- Weighted visitors per value of each dimension, each visitor credited to its smallest value.
WITH conf AS (SELECT DISTINCT cookie FROM cookie_confirmations),
v AS (
  SELECT h.*, CASE WHEN c.cookie IS NOT NULL THEN h.set_cookie ELSE h.uniq END AS visitor
  FROM page_hits h LEFT JOIN conf c ON h.set_cookie = c.cookie
),
pv AS (
  SELECT visitor, MIN(host) AS host, MIN(path) AS path, MIN(query) AS query, MIN(ref_domain) AS ref_domain,
         MIN(agent) AS agent, MIN(type) AS type, MIN(os) AS os, MAX(mult) AS m
  FROM v GROUP BY visitor
)
SELECT dimension, value, CAST(SUM(m) AS BIGINT) AS visitors FROM (
  SELECT 'host' AS dimension, host AS value, m FROM pv UNION ALL
  SELECT 'path', path, m FROM pv UNION ALL
  SELECT 'query', query, m FROM pv UNION ALL
  SELECT 'ref_domain', ref_domain, m FROM pv UNION ALL
  SELECT 'agent', agent, m FROM pv UNION ALL
  SELECT 'type', type, m FROM pv UNION ALL
  SELECT 'os', os, m FROM pv
) WHERE value IS NOT NULL GROUP BY dimension, value
