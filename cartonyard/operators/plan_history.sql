-- Every revision of one PO line in time order: the line with the most records, ties to the lowest.
WITH c AS (
    SELECT pono, partno, count(*) AS n
    FROM (SELECT DISTINCT file_name, line_no, pono, partno FROM plan_lines) GROUP BY ALL
), l AS (SELECT pono, partno FROM c ORDER BY n DESC, pono, partno LIMIT 1),
d AS (SELECT DISTINCT ON (file_name, line_no) p.* FROM plan_lines p JOIN l USING (pono, partno))
SELECT row_number() OVER (ORDER BY upddte, file_name, line_no) AS rev, file_name, line_no, upddte, balqty, bistdp,
       CASE WHEN bistdp <> 0 THEN round(CAST(balqty AS DECIMAL(38, 6)) / bistdp, 3) END AS ctn, reasoncd
FROM d
