-- Invoices opened for the orders due the week after 2022-07-06.
WITH d AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM plan_lines
    WHERE regexp_extract(file_name, '00T([0-9])', 1) = '5'
      AND etdtap BETWEEN DATE '2022-07-11' AND DATE '2022-07-17' AND year(etdtap) = 2022
) , r AS (
    SELECT p.*, coalesce(e.mode, f.mode) AS mode, CASE WHEN e.mode IS NOT NULL THEN e.tokens ELSE f.tokens END AS tokens,
           CASE WHEN substr(p.pono, 1, 1) IN ('#', '@') THEN substr(p.pono, 1, 1) ELSE '' END AS marker
    FROM (SELECT *, CASE WHEN reasoncd LIKE '0%' OR reasoncd LIKE 'M%' THEN 'M' ELSE '-' END AS order_type, CASE WHEN pono LIKE '#%' THEN 'NESC' WHEN pono LIKE '@%' THEN 'ICAM' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 1 THEN 'CK-1' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 2 THEN 'NESC' WHEN CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END = 'INJ' AND bioabt = 3 THEN 'ICAM' ELSE 'CK-2' END AS zone FROM d) p
    LEFT JOIN grouping_rules e ON e.customer = p.bishpc AND e.customer NOT LIKE '%*'
    LEFT JOIN grouping_rules f ON f.customer LIKE '%*' AND substr(f.customer, 1, 2) = substr(p.bishpc, 1, 2)
), g AS (
    SELECT *, CASE mode
        WHEN 'suffix' THEN CASE WHEN list_contains(tokens, right(pono, 3)) THEN marker || right(pono, 3) ELSE marker || 'ALL' END
        WHEN 'prefix' THEN CASE WHEN list_contains(tokens, substr(pono, 1, 3))
                                THEN CASE WHEN marker <> '' THEN substr(pono, 1, 4) ELSE substr(pono, 1, 3) END
                                ELSE 'ALL' END
        WHEN 'each' THEN pono
        WHEN 'family' THEN marker || substr(bishpc, 3)
        ELSE marker || 'ALL' END AS order_group
    FROM r
), o AS (
    SELECT biac, bishpc, shiptype, etdtap, order_group, pc, commercial, order_type, bioabt, zone FROM g GROUP BY ALL
), b AS (
    SELECT o.*, c.prefix_code, coalesce(c.last_running_no, 1) AS seed,
           CASE WHEN zone = 'CK-2' THEN 'C' WHEN zone = 'NESC' THEN 'N' WHEN zone = 'ICAM' THEN 'I'
                WHEN shiptype = 'T' THEN 'I' ELSE shiptype END AS zl
    FROM o LEFT JOIN consignee_book c ON c.factory = 'INJ' AND c.aff_code = o.biac AND c.cust_code = o.bishpc
)
SELECT biac, bishpc, shiptype, etdtap, order_group, pc, commercial, order_type, bioabt, zone, prefix_code,
       seed + row_number() OVER (PARTITION BY prefix_code ORDER BY etdtap, biac, bishpc, shiptype, order_group, pc,
                                 commercial, order_type, bioabt NULLS LAST, zone) AS running_seq,
       CAST(year(etdtap) % 10 AS VARCHAR) || strftime(etdtap, '%m%d') || zl
           || format('{:03d}', row_number() OVER (PARTITION BY etdtap, zl ORDER BY biac, bishpc, shiptype, order_group, pc,
                                           commercial, order_type, bioabt NULLS LAST, zone)) AS zone_code,
       'S' || prefix_code || '-' || strftime(etdtap, '%Y%m%d') || '-'
           || format('{:04d}', row_number() OVER (PARTITION BY prefix_code, etdtap ORDER BY biac, bishpc, shiptype, order_group, pc,
                                           commercial, order_type, bioabt NULLS LAST, zone)) AS references_id
FROM b
