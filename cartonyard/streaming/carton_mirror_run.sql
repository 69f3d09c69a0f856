-- The carton table after every applying scan: latest shelf, checked flag, event count.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, serial_no, event_ts, shelve FROM scan_events
), a AS (
    SELECT e.* FROM e JOIN cartons c ON e.serial_no = c.runningno
), s AS (
    SELECT serial_no, count(*) AS n,
           max(CASE WHEN shelve IS NOT NULL THEN {'t': event_ts, 'i': event_id, 's': shelve} END).s AS last_shelve
    FROM a GROUP BY serial_no
)
SELECT c.runningno, c.partno, coalesce(s.last_shelve, c.shelve) AS shelve,
       CASE WHEN s.n > 0 THEN true ELSE c.is_check END AS is_check, coalesce(s.n, 0) AS events
FROM cartons c LEFT JOIN s ON c.runningno = s.serial_no
