-- Recorded, non-dashboard requests as wire events.
WITH r AS (
  SELECT *,
    regexp_extract(target, '^([^?]*)', 1) AS raw_path,
    CASE WHEN regexp_matches(target, '^[^?]*\?') THEN regexp_extract(target, '^[^?]*\?(.*)$', 1) ELSE '' END AS raw_query,
    CASE WHEN regexp_matches(cookie_header, '(?:^|;)[ \t]*stats_id=')
         THEN regexp_replace(regexp_extract(cookie_header, '(?:^|;)[ \t]*stats_id=([^;]*)', 1), '[ \t]+$', '') END AS v,
    CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> '' THEN forwarded_for ELSE remote_addr END AS addr
  FROM access_log
),
d AS (SELECT *, url_decode(raw_path) AS path_decoded FROM r)
SELECT
  request_id AS event_id, ts, seq,
  NULLIF(lower(CASE WHEN regexp_matches(host_header, '^\[[^\[\]]*\]:[^:]*$') THEN regexp_extract(host_header, '^\[([^\[\]]*)\]', 1)
                    WHEN regexp_matches(host_header, '^[^:]*:[^:]*$') THEN regexp_extract(host_header, '^([^:]*):', 1)
                    ELSE host_header END), '') AS host,
  NULLIF(path_decoded, '') AS path,
  NULLIF(raw_query, '') AS query,
  NULLIF(CASE WHEN regexp_matches(addr, '^\[[^\[\]]*\]:[^:]*$') THEN regexp_extract(addr, '^\[([^\[\]]*)\]', 1)
              WHEN regexp_matches(addr, '^[^:]*:[^:]*$') THEN regexp_extract(addr, '^([^:]*):', 1)
              ELSE addr END, '') AS ip,
  NULLIF(user_agent, '') AS user_agent,
  NULLIF(referrer, '') AS referrer,
  NULLIF(content_type, '') AS content_type,
  CASE WHEN v IS NULL OR v = '' THEN NULLIF(issued_id, '') END AS set_cookie,
  CASE WHEN v IS NULL OR v = '' THEN NULL WHEN starts_with(v, '?') THEN NULLIF(substr(v, 2), '') ELSE v END AS uniq,
  COALESCE(v <> '' AND starts_with(v, '?'), false) AS second_visit
FROM d
WHERE status = 200
  AND (lower(content_type) LIKE 'text/html%' OR lower(content_type) LIKE 'application/atom+xml%'
       OR lower(content_type) LIKE 'application/rss+xml%')
  AND path_decoded NOT IN ('/stats', '/stats/favicon.ico')
