-- Status 200 with an HTML, Atom or RSS content type, in any case.
SELECT request_id, seq, content_type FROM access_log
WHERE status = 200 AND (lower(content_type) LIKE 'text/html%' OR lower(content_type) LIKE 'application/atom+xml%'
                        OR lower(content_type) LIKE 'application/rss+xml%')
