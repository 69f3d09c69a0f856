-- First listed row per partner serial, flagged when counted.
WITH f AS (
    SELECT serial_no, part_no, lot_no, die_no, qty,
           row_number() OVER (PARTITION BY serial_no
                              ORDER BY part_no NULLS LAST, lot_no NULLS LAST, die_no NULLS LAST, qty NULLS LAST) AS rn
    FROM partner_serials
), k AS (
    SELECT runningno, min(partno) AS counted_partno FROM stocktake_counts WHERE stktakechkflg = 1 GROUP BY runningno
)
SELECT serial_no,
       CASE WHEN k.counted_partno IS NOT NULL THEN k.counted_partno ELSE part_no END AS partno,
       CASE WHEN lot_no IS NULL OR regexp_matches(lot_no, '^[0-9]+$') THEN lot_no ELSE '-' END AS lot_no,
       die_no, qty, k.counted_partno IS NOT NULL AS matched
FROM f LEFT JOIN k ON f.serial_no = k.runningno
WHERE rn = 1
