-- Operating system by ordered substring tests on the raw user agent.
SELECT request_id, seq, CASE
  WHEN regexp_matches(user_agent, '(?i)android') THEN 'Android'
  WHEN regexp_matches(user_agent, '(?i)windows') THEN 'Windows'
  WHEN regexp_matches(user_agent, '(?i)ios|iphone|ipad|mobile.*safari') THEN 'iOS'
  WHEN regexp_matches(user_agent, '(?i)macos|mac os|macintosh|darwin') THEN 'macOS'
  WHEN regexp_matches(user_agent, '(?i)linux|x11') THEN 'Linux'
  END AS os
FROM access_log
