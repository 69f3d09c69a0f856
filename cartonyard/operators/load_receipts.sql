-- Receipt records folded into one line per receipt and part.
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
)
SELECT * FROM lines
