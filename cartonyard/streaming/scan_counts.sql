-- Scans per employee per hour.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM scan_events)
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       emp_id, count(emp_id) AS scans
FROM e GROUP BY ALL
