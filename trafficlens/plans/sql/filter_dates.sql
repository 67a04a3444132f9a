-- Views between 2024-03-01 and 2024-05-31 inclusive.
SELECT seq, date FROM page_hits WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
