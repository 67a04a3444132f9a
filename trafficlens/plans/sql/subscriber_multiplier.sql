-- The first number followed by one space and "subscriber"; 1 when absent or beyond 64 bits.
SELECT request_id, seq,
  COALESCE(TRY_CAST(NULLIF(regexp_extract(COALESCE(user_agent, ''), '(?i)([0-9]+) subscriber', 1), '') AS BIGINT), 1) AS mult
FROM access_log
