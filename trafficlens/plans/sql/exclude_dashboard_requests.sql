-- The log without requests for the dashboard page and its icon.
SELECT request_id, seq, target FROM access_log
WHERE url_decode(regexp_extract(target, '^([^?]*)', 1)) NOT IN ('/stats', '/stats/favicon.ico')
