-- Stock count of 2022-12-31 with lot, shelf and pallet from the carton table.
SELECT DATE '2022-12-31' AS snap_date, s.partno, s.runningno, c.lotno, c.shelve, s.shelve AS count_shelve,
       c.palletno, s.stktakechkflg
FROM stocktake_counts s LEFT JOIN cartons c ON s.partno = c.partno AND s.runningno = c.runningno
