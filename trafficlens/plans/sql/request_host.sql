-- Host header with the port rule applied, lower-cased; NULL when empty.
SELECT request_id, seq, NULLIF(lower(
  CASE WHEN regexp_matches(host_header, '^\[[^\[\]]*\]:[^:]*$') THEN regexp_extract(host_header, '^\[([^\[\]]*)\]', 1)
       WHEN regexp_matches(host_header, '^[^:]*:[^:]*$') THEN regexp_extract(host_header, '^([^:]*):', 1)
       ELSE host_header END), '') AS host
FROM access_log
