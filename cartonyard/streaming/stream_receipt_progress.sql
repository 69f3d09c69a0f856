-- Planned, received-scan and remaining cartons per receipt.
WITH l0 AS (
    SELECT receivingkey, partno, max({'f': file_name, 'n': line_no, 'c': plnctn}) AS lst
    FROM receipt_rows GROUP BY receivingkey, partno
), p AS (SELECT receivingkey, sum(lst.c) AS plan_ctn FROM l0 GROUP BY receivingkey),
s AS (
    SELECT c.invoiceno, count(*) AS n
    FROM (SELECT DISTINCT serial_no FROM scan_events WHERE receive_type = 'R') e
    JOIN cartons c ON e.serial_no = c.runningno GROUP BY c.invoiceno
)
SELECT receivingkey, plan_ctn, coalesce(n, 0) AS rec_ctn, plan_ctn - coalesce(n, 0) AS remaining,
       plan_ctn - coalesce(n, 0) <= 0 AS complete
FROM p LEFT JOIN s ON p.receivingkey = s.invoiceno
