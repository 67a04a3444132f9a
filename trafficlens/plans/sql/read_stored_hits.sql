-- The fact table as stored.
SELECT event_id, date, host, type, uniq, mult, seq FROM page_hits
