-- Cartons of every production lot by the invoice and customer they went to.
WITH boxes AS (
    SELECT DISTINCT ON (source_file, row_no, box_no) source_file, row_no, serial_no, scanned_ts, scan_id
    FROM scan_outs ORDER BY source_file, row_no, box_no, scanned_ts DESC, scan_id DESC
), placed AS (
    SELECT DISTINCT ON (serial_no) * FROM boxes ORDER BY serial_no, scanned_ts DESC, scan_id DESC
), rows AS (
    SELECT DISTINCT source_file, row_no, CASE WHEN trim(bhivno) NOT IN ('', 'nan') THEN trim(bhivno) END AS invoice,
           CASE WHEN trim(bhsafn) NOT IN ('', 'nan') THEN trim(bhsafn) END AS customer
    FROM packing_rows
)
SELECT partno, lotno, invoice, customer, count(*) AS cartons, count(*) FILTER (stockquantity > 0) AS in_stock,
       sum(receivingquantity) AS pieces, count(DISTINCT invoiceno) AS receipts, max(scanned_ts) AS last_out
FROM cartons LEFT JOIN placed ON runningno = serial_no LEFT JOIN rows USING (source_file, row_no)
GROUP BY partno, lotno, invoice, customer
