-- INJ plan records departing the week after 2022-07-06.
WITH d AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM plan_lines
    WHERE regexp_extract(file_name, '00T([0-9])', 1) = '5'
      AND etdtap BETWEEN DATE '2022-07-11' AND DATE '2022-07-17' AND year(etdtap) = 2022
)
SELECT file_name, line_no, pono, partno, etdtap,
       CASE WHEN reasoncd LIKE '0%' OR reasoncd LIKE 'M%' THEN 'M' ELSE '-' END AS order_type
FROM d
