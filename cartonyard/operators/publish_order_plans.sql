-- Each part's name, pack and factory from its latest plan record.
WITH d AS (SELECT DISTINCT ON (file_name, line_no) *, CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END AS factory FROM plan_lines), p AS (
    SELECT partno, max({'u': upddte, 'f': file_name, 'n': line_no, 'p': partname, 's': bistdp, 'c': factory}) AS l,
           count(*) AS plans
    FROM d GROUP BY partno
)
SELECT partno, l.p AS partname, l.s AS bistdp, l.c AS factory, plans FROM p
