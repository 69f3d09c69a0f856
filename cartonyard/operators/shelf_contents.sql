-- Everything on the hold shelf by part, lot and serial.
SELECT row_number() OVER (ORDER BY partno NULLS LAST, lotno NULLS LAST, runningno) AS pos,
       runningno, partno, lotno, stockquantity, palletno
FROM cartons
WHERE shelve = 'S-HOLD'
