-- Factory, unit, warehouse and part type of each receipt record.
WITH r AS (SELECT DISTINCT file_name, line_no, receivingkey, partno FROM receipt_rows),
m AS (SELECT DISTINCT partno FROM plan_lines)
SELECT file_name, line_no, receivingkey, r.partno,
       CASE WHEN receivingkey LIKE 'TI%' THEN 'INJ' ELSE 'AW' END AS factory,
       CASE WHEN receivingkey LIKE 'TI%' THEN 'BOX' ELSE 'COIL' END AS unit,
       CASE WHEN receivingkey LIKE 'TI1%' THEN 'DOM' WHEN receivingkey LIKE 'TI%' THEN 'INJ' ELSE 'AW' END AS whs,
       CASE WHEN r.partno LIKE '18%' THEN 'WIRE' WHEN r.partno LIKE '71%' THEN 'PLATE' ELSE 'PART' END AS part_type,
       m.partno IS NOT NULL AS known
FROM r LEFT JOIN m ON r.partno = m.partno
