-- Shipping zone of each distinct factory, PO and zone digit.
SELECT DISTINCT CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END AS factory, pono, bioabt, CASE WHEN pono LIKE '#%' THEN 'NESC' WHEN pono LIKE '@%' THEN 'ICAM' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 1 THEN 'CK-1' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 2 THEN 'NESC' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 3 THEN 'ICAM' ELSE 'CK-2' END AS zone FROM plan_lines
