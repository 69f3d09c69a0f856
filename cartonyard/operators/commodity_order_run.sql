-- Every plan of both factories in orders split by commodity.
WITH d AS (SELECT DISTINCT ON (file_name, line_no) * FROM plan_lines), r AS (
    SELECT d.*, coalesce(e.mode, f.mode) AS mode, CASE WHEN e.mode IS NULL THEN f.tokens ELSE e.tokens END AS tokens,
           CASE WHEN left(pono, 1) IN ('#', '@') THEN left(pono, 1) ELSE '' END AS marker,
           CASE WHEN regexp_extract(file_name, '00T(.)', 1) = '5' THEN 'INJ' ELSE 'AW' END AS factory
    FROM d LEFT JOIN grouping_rules e ON e.customer = bishpc
    LEFT JOIN grouping_rules f ON f.customer = left(bishpc, 2) || '*'
), g AS (
    SELECT *, CASE WHEN factory <> 'INJ' THEN NULL
        WHEN mode = 'suffix' THEN marker || CASE WHEN list_contains(tokens, right(pono, 3)) THEN right(pono, 3) ELSE 'ALL' END
        WHEN mode = 'prefix' THEN CASE WHEN NOT list_contains(tokens, left(pono, 3)) THEN 'ALL'
                                       WHEN marker <> '' THEN left(pono, 4) ELSE left(pono, 3) END
        WHEN mode = 'each' THEN pono WHEN mode = 'family' THEN marker || substr(bishpc, 3) ELSE marker || 'ALL' END AS order_group
    FROM r
)
SELECT factory, biac, bishpc, shiptype, etdtap, order_group, pc, commercial, ordertype, bioabt, bicomd, count(*) AS plans,
       count(DISTINCT (partno, trim(pono))) AS lines,
       CAST(round(sum(CASE WHEN bistdp <> 0 THEN CAST(balqty / bistdp AS DECIMAL(38, 12)) END), 0) AS BIGINT) AS ctn
FROM g GROUP BY ALL HAVING ctn > 0
