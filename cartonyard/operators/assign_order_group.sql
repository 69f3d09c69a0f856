-- Order group of each distinct INJ customer and PO.
WITH r AS (
    SELECT p.*, coalesce(e.mode, f.mode) AS mode, CASE WHEN e.mode IS NOT NULL THEN e.tokens ELSE f.tokens END AS tokens,
           CASE WHEN substr(p.pono, 1, 1) IN ('#', '@') THEN substr(p.pono, 1, 1) ELSE '' END AS marker
    FROM (SELECT DISTINCT bishpc, pono FROM plan_lines WHERE regexp_extract(file_name, '00T([0-9])', 1) = '5') p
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
)
SELECT bishpc, pono, order_group FROM g
