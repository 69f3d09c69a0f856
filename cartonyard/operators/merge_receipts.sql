-- Receipts of one class in one file on one day merged into one, for every receipt date.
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
), rc AS (
    SELECT DISTINCT receivingkey, substr(receivingkey, 1, 3) AS cls, file_name, receivingdte FROM lines
    WHERE substr(receivingkey, 1, 3) IN ('TI1', 'TI2') AND receivingdte IS NOT NULL
), g AS (
    SELECT receivingdte, file_name, cls, count(*) AS members,
           array_to_string(list_sort(list_distinct(list(right(receivingkey, 2)))), ',') AS olderkey
    FROM rc GROUP BY ALL HAVING count(*) >= 2
), gk AS (
    SELECT *, CASE WHEN cls = 'TI1' THEN 'SD' ELSE 'SI' END || strftime(receivingdte, '%y%m%d')
              || format('{:02d}', row_number() OVER (PARTITION BY receivingdte, cls ORDER BY file_name))
              AS merged_key
    FROM g
), ml AS (
    SELECT gk.merged_key, lines.partno, sum(lines.plnctn) AS plnctn, sum(lines.plnqty) AS plnqty,
           any_value(gk.olderkey) AS olderkey, any_value(gk.members) AS members
    FROM lines JOIN rc ON lines.receivingkey = rc.receivingkey
    JOIN gk ON rc.receivingdte = gk.receivingdte AND rc.file_name = gk.file_name AND rc.cls = gk.cls
    GROUP BY ALL
)
SELECT merged_key, partno, row_number() OVER (PARTITION BY merged_key ORDER BY partno) AS seq,
       plnctn, plnqty, olderkey, members
FROM ml
