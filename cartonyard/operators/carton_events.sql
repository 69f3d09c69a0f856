-- Receive events of the cartons not yet mirrored.
SELECT runningno, CASE WHEN invoiceno LIKE 'TI%' THEN 'INJ' ELSE 'AW' END AS factory,
       invoiceno AS receive_no, partno AS part_no, lotno AS lot_no, caseid AS case_id,
       receivingquantity AS std_pack_qty, shelve, coalesce(palletno, '-') AS pallet_no,
       coalesce(shelve = 'S-PLOUT', false) AS transfer_out, 'R' AS event_trigger
FROM cartons WHERE is_check IS NOT TRUE
