-- Part type, unit and factory of every part number seen.
WITH p AS (SELECT partno FROM cartons UNION SELECT partno FROM plan_lines UNION SELECT partno FROM receipt_rows)
SELECT partno,
       CASE WHEN partno LIKE '18%' THEN 'WIRE' WHEN partno LIKE '71%' THEN 'PLATE' ELSE 'PART' END AS part_type,
       CASE WHEN partno LIKE '18%' THEN 'COIL' ELSE 'BOX' END AS unit,
       CASE WHEN partno LIKE '18%' THEN 'AW' ELSE 'INJ' END AS factory
FROM p
