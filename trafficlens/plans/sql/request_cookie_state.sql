-- The tracking cookie's state per request.
WITH c AS (
  SELECT request_id, seq, issued_id,
    CASE WHEN regexp_matches(cookie_header, '(?:^|;)[ \t]*stats_id=')
         THEN regexp_replace(regexp_extract(cookie_header, '(?:^|;)[ \t]*stats_id=([^;]*)', 1), '[ \t]+$', '') END AS v
  FROM access_log
)
SELECT request_id, seq,
  CASE WHEN v IS NULL OR v = '' THEN 'new' WHEN starts_with(v, '?') THEN 'second' ELSE 'known' END AS state,
  CASE WHEN v IS NULL OR v = '' THEN issued_id END AS set_cookie,
  CASE WHEN v IS NULL OR v = '' THEN NULL WHEN starts_with(v, '?') THEN substr(v, 2) ELSE v END AS uniq,
  COALESCE(v <> '' AND starts_with(v, '?'), false) AS second_visit
FROM c
