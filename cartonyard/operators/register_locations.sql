-- Each shelf seen on cartons with the cartons on it.
SELECT shelve, count(*) AS cartons FROM cartons WHERE shelve IS NOT NULL GROUP BY shelve
