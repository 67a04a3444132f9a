-- Forwarding header when non-empty, else the peer address, with the port rule applied.
WITH a AS (SELECT request_id, seq, CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> '' THEN forwarded_for ELSE remote_addr END AS x FROM access_log)
SELECT request_id, seq,
  CASE WHEN regexp_matches(x, '^\[[^\[\]]*\]:[^:]*$') THEN regexp_extract(x, '^\[([^\[\]]*)\]', 1)
       WHEN regexp_matches(x, '^[^:]*:[^:]*$') THEN regexp_extract(x, '^([^:]*):', 1)
       ELSE x END AS client_ip
FROM a
