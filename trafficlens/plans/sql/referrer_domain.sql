-- Host of each absolute referrer URL, userinfo and port removed, web hosts lower-cased, leading www. removed.
WITH r AS (
  SELECT request_id, seq,
    regexp_replace(regexp_replace(COALESCE(referrer, ''), '[\t\n\r]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u
  FROM access_log
),
p AS (
  SELECT request_id, seq,
    regexp_matches(u, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\[\]]*)(?::0*(?:[0-5]?[0-9]{0,4}|6[0-4][0-9]{3}|65[0-4][0-9]{2}|655[0-2][0-9]|6553[0-5]))?(?:[/?#].*)?$') AS ok,
    lower(regexp_extract(u, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\[\]]*)(?::0*(?:[0-5]?[0-9]{0,4}|6[0-4][0-9]{3}|65[0-4][0-9]{2}|655[0-2][0-9]|6553[0-5]))?(?:[/?#].*)?$', 1)) AS scheme,
    regexp_extract(u, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\[\]]*)(?::0*(?:[0-5]?[0-9]{0,4}|6[0-4][0-9]{3}|65[0-4][0-9]{2}|655[0-2][0-9]|6553[0-5]))?(?:[/?#].*)?$', 2) AS host
  FROM r
)
SELECT request_id, seq,
  CASE WHEN ok AND host <> '' AND (starts_with(host, '[') OR NOT regexp_matches(host, '[\x00-\x20#%/:<>?@\[\\\]^|\x7f]'))
       THEN NULLIF(regexp_replace(CASE WHEN scheme IN ('http', 'https', 'ws', 'wss', 'ftp') THEN lower(host) ELSE host END,
                                  '^(?:www\.)+', ''), '')
  END AS ref_domain
FROM p
