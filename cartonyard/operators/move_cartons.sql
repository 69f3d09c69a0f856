-- Issue the cartons counted on S-RECHECK out to S-PLOUT.
WITH m AS (SELECT DISTINCT partno, runningno FROM stocktake_counts WHERE shelve = 'S-RECHECK')
SELECT c.runningno, 'S-PLOUT' AS shelve, c.shelve AS reclocate, CAST(0 AS DECIMAL(18, 3)) AS stockquantity,
       TIMESTAMP '2022-12-31 12:00:00' AS sidte
FROM m JOIN cartons c ON m.partno = c.partno AND m.runningno = c.runningno
