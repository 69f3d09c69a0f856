-- Cartons and pieces in stock per part.
SELECT partno, CAST(NULL AS DECIMAL(18, 3)) AS receivingquantity, count(*) AS ctn, sum(stockquantity) AS pieces
FROM cartons
WHERE shelve IS NOT NULL AND shelve NOT IN ('S-PLOUT', 'S-XXX', 'S-CK1')
GROUP BY partno
