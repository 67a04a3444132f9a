-- Browser views of one site.
SELECT seq, host, type FROM page_hits WHERE type = 'browser' AND host = 'harbor-notes.example'
