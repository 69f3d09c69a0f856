-- Named pallets with their carton totals and one box per loose carton.
WITH r AS (SELECT DISTINCT ON (source_file, row_no) * FROM packing_rows), t AS (
    SELECT source_file, row_no,
           CASE WHEN trim(bhivno) IN ('', 'nan') THEN NULL ELSE trim(bhivno) END AS invoice,
           CASE WHEN trim(bhodpo) IN ('', 'nan') THEN NULL ELSE trim(bhodpo) END AS pono,
           CASE WHEN trim(bhivdt) IN ('', 'nan') THEN NULL ELSE trim(bhivdt) END AS d,
           CASE WHEN trim(bhsafn) IN ('', 'nan') THEN NULL ELSE trim(bhsafn) END AS customer,
           CASE WHEN trim(bhypat) IN ('', 'nan') THEN NULL ELSE trim(bhypat) END AS partno,
           CASE WHEN trim(bhpaln) IN ('', 'nan') THEN NULL ELSE trim(bhpaln) END AS p,
           CASE WHEN trim(bhctn) IN ('', 'nan') THEN NULL ELSE trim(bhctn) END AS c
    FROM r
), cl AS (
    SELECT source_file, row_no, invoice, pono,
           CASE WHEN regexp_matches(lpad(d, 6, '0'), '^[0-9]{6}$') AND length(d) <= 6
                THEN CAST(try_strptime('20' || substr(lpad(d, 6, '0'), 5, 2) || substr(lpad(d, 6, '0'), 3, 2)
                                       || substr(lpad(d, 6, '0'), 1, 2), '%Y%m%d') AS DATE) END AS ship_date,
           customer, partno,
           CASE WHEN p IS NULL THEN '-'
                WHEN TRY_CAST(p AS DOUBLE) = floor(TRY_CAST(p AS DOUBLE))
                THEN 'P' || format('{:03d}', CAST(TRY_CAST(p AS DOUBLE) AS BIGINT))
                ELSE p END AS pallet,
           CASE WHEN TRY_CAST(c AS DECIMAL(18, 3)) = floor(TRY_CAST(c AS DECIMAL(18, 3)))
                THEN CAST(TRY_CAST(c AS DECIMAL(18, 3)) AS BIGINT) END AS ctn,
           right(invoice, 1) AS ship_type, TRY_CAST(substr(invoice, 6, 4) AS BIGINT) AS running_no
    FROM t
), pl AS (
    SELECT trim(bisafn) AS customer, trim(shiptype) AS ship_type, etdtap AS ship_date, trim(pono) AS pono,
           trim(partno) AS partno, max({'u': upddte, 'f': file_name, 'n': line_no}) AS m
    FROM plan_lines GROUP BY ALL
), mt AS (
    SELECT cl.*, pl.m.f AS plan_file, pl.m.n AS plan_line, pl.m.f IS NOT NULL AS is_matched
    FROM cl LEFT JOIN pl ON cl.customer = pl.customer AND cl.ship_type = pl.ship_type
         AND cl.ship_date = pl.ship_date AND cl.pono = pl.pono AND cl.partno = pl.partno
), dd AS (
    SELECT invoice, plan_file, plan_line, ctn, pallet, any_value(running_no) AS running_no,
           min({'s': source_file, 'r': row_no}) AS fr
    FROM mt WHERE is_matched AND ctn > 0 GROUP BY invoice, plan_file, plan_line, ctn, pallet
), named AS (
    SELECT invoice, 'P' AS pallet_type, TRY_CAST(substr(pallet, 2) AS BIGINT) AS pallet_no, sum(ctn) AS pallet_total
    FROM dd WHERE pallet <> '-' GROUP BY ALL
), loose AS (
    SELECT invoice, sum(ctn) AS total FROM dd WHERE pallet = '-' GROUP BY invoice
), boxes AS (
    SELECT invoice, 'C' AS pallet_type, unnest(range(1, CAST(total AS BIGINT) + 1)) AS pallet_no, 1 AS pallet_total FROM loose
), a AS (SELECT * FROM named UNION ALL SELECT * FROM boxes)
SELECT invoice, pallet_type, pallet_no, pallet_type || format('{:03d}', pallet_no) AS label, pallet_total
FROM a
