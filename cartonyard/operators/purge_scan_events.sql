-- Scan events after 00:00 on Monday of the week before 2022-12-28's week.
SELECT event_id, serial_no, emp_id, event_ts FROM scan_events
WHERE event_ts > CAST(date_trunc('week', DATE '2022-12-28') AS TIMESTAMP) - INTERVAL 7 DAYS
