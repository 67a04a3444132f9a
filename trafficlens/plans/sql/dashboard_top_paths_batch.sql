-- Top browser paths with Others for every saved dashboard request.
WITH parts AS (
  SELECT request_id, requested_at,
         unnest(string_split(raw_query, '&')) AS pair,
         unnest(range(1, len(string_split(raw_query, '&')) + 1)) AS pos
  FROM dashboard_requests
),
kv AS (
  SELECT request_id, requested_at, pos,
    url_decode(replace(CASE WHEN strpos(pair, '=') > 0 THEN substr(pair, 1, strpos(pair, '=') - 1) ELSE pair END, '+', ' ')) AS k,
    url_decode(replace(CASE WHEN strpos(pair, '=') > 0 THEN substr(pair, strpos(pair, '=') + 1) ELSE '' END, '+', ' ')) AS v
  FROM parts WHERE pair <> ''
),
firsts AS (SELECT request_id, k, arg_min(v, pos) AS v FROM kv GROUP BY request_id, k),
wide AS (
  SELECT r.request_id, r.requested_at,
    max(CASE WHEN f.k = 'from' THEN f.v END) AS f_from, max(CASE WHEN f.k = 'to' THEN f.v END) AS f_to,
    max(CASE WHEN f.k = 'host' THEN f.v END) AS host, max(CASE WHEN f.k = 'path' THEN f.v END) AS path,
    max(CASE WHEN f.k = 'query' THEN f.v END) AS query, max(CASE WHEN f.k = 'ref_domain' THEN f.v END) AS ref_domain,
    max(CASE WHEN f.k = 'agent' THEN f.v END) AS agent, max(CASE WHEN f.k = 'type' THEN f.v END) AS type,
    max(CASE WHEN f.k = 'os' THEN f.v END) AS os
  FROM dashboard_requests r LEFT JOIN firsts f ON f.request_id = r.request_id
  GROUP BY r.request_id, r.requested_at
),
dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(f_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_from AS DATE) END AS d_from,
    CASE WHEN regexp_full_match(f_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_to AS DATE) END AS d_to
  FROM wide
),
parsed AS (
  SELECT request_id,
    CASE WHEN d_from IS NOT NULL AND d_to IS NOT NULL THEN d_from ELSE make_date(year(timezone('UTC', requested_at)), 1, 1) END AS from_date,
    CASE WHEN d_from IS NOT NULL AND d_to IS NOT NULL THEN d_to ELSE make_date(year(timezone('UTC', requested_at)), 12, 31) END AS to_date,
    host, path, query, ref_domain, agent, type, os
  FROM dated
),
counts AS (
  SELECT p.request_id, h.path AS value, COUNT(*) AS count
  FROM parsed p JOIN page_hits h ON h.date BETWEEN p.from_date AND p.to_date
    AND h.type = 'browser' AND h.path IS NOT NULL
    AND (p.host IS NULL OR (p.host <> '' AND h.host = p.host))
    AND (p.path IS NULL OR (p.path <> '' AND h.path = p.path))
    AND (p.query IS NULL OR (p.query <> '' AND h.query = p.query))
    AND (p.ref_domain IS NULL OR (p.ref_domain <> '' AND h.ref_domain = p.ref_domain))
    AND (p.agent IS NULL OR (p.agent <> '' AND h.agent = p.agent))
    AND (p.type IS NULL OR (p.type <> '' AND h.type = p.type))
    AND (p.os IS NULL OR (p.os <> '' AND h.os = p.os))
  GROUP BY p.request_id, h.path
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY count DESC, value ASC) AS rn FROM counts)
SELECT request_id, CAST(rn AS INTEGER) AS rank, value, count FROM ranked WHERE rn <= 10
UNION ALL
SELECT request_id, 11, NULL, CAST(SUM(count) AS BIGINT) FROM ranked WHERE rn > 10 GROUP BY request_id HAVING SUM(count) > 0
