-- Distinct (cookie, seq) of recorded second visits.
WITH r AS (
  SELECT *,
    CASE WHEN regexp_matches(cookie_header, '(?:^|;)[ \t]*stats_id=')
         THEN regexp_replace(regexp_extract(cookie_header, '(?:^|;)[ \t]*stats_id=([^;]*)', 1), '[ \t]+$', '') END AS v
  FROM access_log
  WHERE status = 200
    AND (lower(content_type) LIKE 'text/html%' OR lower(content_type) LIKE 'application/atom+xml%'
         OR lower(content_type) LIKE 'application/rss+xml%')
    AND url_decode(regexp_extract(target, '^([^?]*)', 1)) NOT IN ('/stats', '/stats/favicon.ico')
)
SELECT DISTINCT substr(v, 2) AS cookie, seq FROM r WHERE starts_with(v, '?') AND length(v) > 1
