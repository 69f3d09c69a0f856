-- Partner book against the stock count and the carton table, per part.
WITH s AS (
    SELECT partno,
           count(*) FILTER (WHERE stktakechkflg = 1 AND shelve IS NOT NULL
                            AND shelve NOT IN ('S-PLOUT', 'S-XXX', 'S-CK1')) AS counted_valid,
           count(*) FILTER (WHERE stktakechkflg = 1) AS counted_all,
           count(*) FILTER (WHERE (stktakechkflg IS NULL OR stktakechkflg <> 1) AND shelve = 'S-RECHECK') AS recheck
    FROM stocktake_counts GROUP BY partno
), c AS (
    SELECT partno, count(*) AS stock_ctn FROM cartons
    WHERE shelve IS NOT NULL AND shelve NOT IN ('S-PLOUT', 'S-CK1') GROUP BY partno
), p AS (
    SELECT coalesce(b.part_no, s.partno) AS partno, coalesce(b.ctn, 0) AS book_ctn,
           coalesce(s.counted_valid, 0) AS counted_valid, coalesce(s.counted_all, 0) AS counted_all,
           coalesce(s.recheck, 0) AS recheck
    FROM partner_book b FULL OUTER JOIN s ON b.part_no = s.partno
)
SELECT p.partno, book_ctn, counted_valid, counted_all, recheck, coalesce(c.stock_ctn, 0) AS stock_ctn,
       book_ctn = counted_valid AS matched
FROM p LEFT JOIN c ON p.partno = c.partno
