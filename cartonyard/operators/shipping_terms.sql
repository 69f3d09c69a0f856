-- Loading area, transport, zone letter and packing per ship type and zone.
WITH z AS (SELECT DISTINCT shiptype, CASE WHEN pono LIKE '#%' THEN 'NESC' WHEN pono LIKE '@%' THEN 'ICAM' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 1 THEN 'CK-1' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 2 THEN 'NESC' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 3 THEN 'ICAM' ELSE 'CK-2' END AS zone FROM plan_lines), t AS (
    SELECT *, CASE WHEN shiptype = 'T' OR zone IN ('NESC', 'ICAM') THEN 'CK-1' ELSE 'CK-2' END AS loading_area FROM z
)
SELECT shiptype, zone, loading_area,
       CASE shiptype WHEN 'T' THEN 'TRUCK' WHEN 'A' THEN 'AIR' ELSE 'LCL' END AS ship_der,
       CASE WHEN zone = 'CK-2' THEN 'C' WHEN zone = 'NESC' THEN 'N' WHEN zone = 'ICAM' THEN 'I'
            WHEN shiptype = 'T' THEN 'I' ELSE shiptype END AS zone_letter,
       CASE WHEN loading_area = 'CK-1' THEN 'DOMESTIC' ELSE 'BONDED' END AS packing
FROM t
