-- Per site and UTC day: requests, recordable requests and captured events.
WITH r AS (
  SELECT
    NULLIF(lower(CASE WHEN regexp_matches(host_header, '^\[[^\[\]]*\]:[^:]*$') THEN regexp_extract(host_header, '^\[([^\[\]]*)\]', 1)
                      WHEN regexp_matches(host_header, '^[^:]*:[^:]*$') THEN regexp_extract(host_header, '^([^:]*):', 1)
                      ELSE host_header END), '') AS host,
    CAST(timezone('UTC', ts) AS DATE) AS date,
    COALESCE(status = 200 AND (lower(content_type) LIKE 'text/html%' OR lower(content_type) LIKE 'application/atom+xml%'
             OR lower(content_type) LIKE 'application/rss+xml%'), false) AS loggable,
    url_decode(regexp_extract(target, '^([^?]*)', 1)) IN ('/stats', '/stats/favicon.ico') AS dash
  FROM access_log
)
SELECT host, date, COUNT(*) AS requests, COUNT(*) FILTER (WHERE loggable) AS loggable,
       COUNT(*) FILTER (WHERE loggable AND NOT dash) AS captured
FROM r GROUP BY host, date
