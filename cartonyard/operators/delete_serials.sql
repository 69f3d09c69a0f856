-- Cartons left after removing the partner serials listed without a lot.
SELECT runningno, partno, shelve, stockquantity FROM cartons
WHERE runningno NOT IN (SELECT serial_no FROM partner_serials WHERE lot_no IS NULL)
