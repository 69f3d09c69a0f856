-- Loading progress of every invoice with tickets. Only counts of tickets are needed, so they are told by packing row and box.
WITH p AS (SELECT DISTINCT ON (source_file, row_no) * FROM packing_rows), c AS (
    SELECT source_file, row_no, nullif(nullif(trim(bhivno), ''), 'nan') AS invoice, trim(bhodpo) AS pono, trim(bhsafn) AS customer,
           trim(bhypat) AS partno, TRY_CAST(trim(bhctn) AS DECIMAL(18, 3)) AS ctn,
           coalesce(CAST(TRY_CAST(nullif(trim(bhpaln), 'nan') AS DOUBLE) AS VARCHAR), nullif(nullif(trim(bhpaln), ''), 'nan'), '-') AS pallet,
           try_strptime(lpad(trim(bhivdt), 6, '0'), '%d%m%y')::DATE AS ship_date
    FROM p
), plan AS (
    SELECT trim(bisafn) AS customer, trim(shiptype) AS ship_type, etdtap AS ship_date, trim(pono) AS pono, trim(partno) AS partno,
           max({'u': upddte, 'f': file_name, 'n': line_no}) AS plan
    FROM plan_lines GROUP BY ALL
), packed AS (
    SELECT invoice, plan, ctn, pallet, min({'f': source_file, 'n': row_no}) AS r
    FROM c JOIN plan ON c.customer = plan.customer AND right(invoice, 1) = ship_type AND c.ship_date = plan.ship_date
                    AND c.pono = plan.pono AND c.partno = plan.partno
    WHERE ctn > 0 AND ctn = floor(ctn) GROUP BY ALL
), held AS (
    SELECT DISTINCT ON (s.source_file, s.row_no, box_no) s.source_file, s.row_no, receivingquantity, scanned_ts
    FROM scan_outs s JOIN cartons ON serial_no = runningno
    JOIN packed ON s.source_file = r.f AND s.row_no = r.n AND box_no BETWEEN 1 AND ctn
    ORDER BY s.source_file, s.row_no, box_no, scanned_ts DESC, scan_id DESC
), per_row AS (
    SELECT source_file, row_no, count(*) AS n, sum(receivingquantity) AS pieces, max(scanned_ts) AS last_scan FROM held GROUP BY ALL
)
SELECT invoice, CAST(sum(ctn) AS BIGINT) AS tickets, coalesce(sum(n), 0) AS scanned, coalesce(sum(pieces), 0) AS pieces,
       coalesce(sum(n), 0) = sum(ctn) AS is_complete, max(last_scan) AS last_scan
FROM packed LEFT JOIN per_row ON r.f = source_file AND r.n = row_no
GROUP BY invoice
