-- Packing-list rows as typed rows.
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
)
SELECT * FROM cl
