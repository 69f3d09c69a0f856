-- Group, type, warehouse, site and factory of each receipt key.
SELECT DISTINCT receivingkey,
       CASE WHEN receivingkey LIKE 'TI1%' THEN 'D' ELSE 'C' END AS tagrp,
       CASE WHEN receivingkey LIKE 'TI1%' THEN '05' ELSE '01' END AS rec_type,
       CASE WHEN receivingkey LIKE 'TI1%' THEN 'DOM' WHEN receivingkey LIKE 'TI%' THEN 'INJ' ELSE 'AW' END AS whs,
       CASE WHEN receivingkey LIKE 'TI1%' THEN 'CK-1' ELSE 'CK-2' END AS site,
       CASE WHEN receivingkey LIKE 'TI%' THEN 'INJ' ELSE 'AW' END AS factory
FROM receipt_rows
