-- Unchecked cartons handed to receipt lines in serial order.
WITH l0 AS (
    SELECT receivingkey, partno,
           min({'f': file_name, 'n': line_no}) AS fst,
           max({'f': file_name, 'n': line_no, 'c': plnctn, 'q': plnqty}) AS lst
    FROM receipt_rows GROUP BY receivingkey, partno
), h AS (
    SELECT receivingkey, min({'f': file_name, 'n': line_no, 'd': aetodt}) AS hd
    FROM receipt_rows GROUP BY receivingkey
), lines AS (
    SELECT l0.receivingkey,
           row_number() OVER (PARTITION BY l0.receivingkey ORDER BY fst.f, fst.n) AS receivingseq,
           partno, lst.c AS plnctn, lst.q AS plnqty, hd.d AS receivingdte, hd.f AS file_name
    FROM l0 JOIN h ON l0.receivingkey = h.receivingkey
), r AS (
    SELECT *, sum(plnctn) OVER (PARTITION BY receivingkey, partno ORDER BY receivingseq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
    FROM lines
), c AS (
    SELECT runningno, invoiceno, partno,
           row_number() OVER (PARTITION BY invoiceno, partno ORDER BY runningno) AS rk
    FROM cartons WHERE is_check IS NOT TRUE
)
SELECT c.runningno, r.receivingkey, r.partno, r.receivingseq, CAST(c.rk - floor(r.hi - r.plnctn) AS BIGINT) AS rank_in_line
FROM c JOIN r ON c.invoiceno = r.receivingkey AND c.partno = r.partno AND c.rk > r.hi - r.plnctn AND c.rk <= r.hi
