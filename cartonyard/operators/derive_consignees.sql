-- One consignee per factory, affiliate and customer.
WITH d AS (SELECT DISTINCT ON (file_name, line_no) *, CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END AS factory FROM plan_lines)
SELECT factory, biac, bishpc,
       max({'u': upddte, 'f': file_name, 'n': line_no, 'v': bisafn}).v AS cust_name,
       min({'u': upddte, 'f': file_name, 'n': line_no, 'v': biivpx}).v AS prefix_code,
       count(*) AS plans
FROM d GROUP BY ALL
