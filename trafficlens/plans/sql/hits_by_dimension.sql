-- Views per non-NULL value of each filterable dimension.
SELECT dimension, value, COUNT(*) AS views FROM (
  SELECT 'host' AS dimension, host AS value FROM page_hits UNION ALL
  SELECT 'path', path FROM page_hits UNION ALL
  SELECT 'query', query FROM page_hits UNION ALL
  SELECT 'ref_domain', ref_domain FROM page_hits UNION ALL
  SELECT 'agent', agent FROM page_hits UNION ALL
  SELECT 'type', type FROM page_hits UNION ALL
  SELECT 'os', os FROM page_hits
) WHERE value IS NOT NULL GROUP BY dimension, value
