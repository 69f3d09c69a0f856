-- Each carton's stays on shelves: neighbouring scans on the same shelf are one.
WITH e AS (
    SELECT DISTINCT ON (event_id) serial_no AS runningno, event_id, event_ts, shelve FROM scan_events
    WHERE shelve IS NOT NULL AND serial_no IN (SELECT runningno FROM cartons)
), m AS (
    SELECT *, shelve IS DISTINCT FROM lag(shelve) OVER (PARTITION BY runningno ORDER BY event_ts, event_id) AS moved FROM e
), s AS (
    SELECT *, CAST(count(*) FILTER (moved) OVER (PARTITION BY runningno ORDER BY event_ts, event_id) AS BIGINT) AS stay FROM m
), g AS (SELECT runningno, stay, any_value(shelve) AS shelve, min(event_ts) AS from_ts, count(*) AS events FROM s GROUP BY runningno, stay)
SELECT runningno, stay, shelve, from_ts, lead(from_ts) OVER (PARTITION BY runningno ORDER BY stay) AS to_ts, events FROM g
