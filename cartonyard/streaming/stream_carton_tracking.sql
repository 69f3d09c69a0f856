-- Tracking messages for each distinct event naming a carton.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM scan_events), t AS (
    SELECT e.event_id, e.whs, CASE WHEN c.invoiceno LIKE 'TI%' THEN 'INJ' ELSE 'AW' END AS factory,
           CASE WHEN regexp_matches(substr(c.invoiceno, 3, 6), '^[0-9]{6}$')
                THEN CAST(try_strptime('20' || substr(c.invoiceno, 3, 6), '%Y%m%d') AS DATE) END AS rec_date,
           c.invoiceno AS invoice_no, e.part_no, e.serial_no, c.lotno AS lot_no, coalesce(c.caseno, 0) AS case_no,
           e.shelve, coalesce(c.palletno, '-') AS pallet_no, c.stockquantity > 0 AS on_stock,
           e.receive_type AS event_trigger, coalesce(e.emp_id, 'NO') AS emp_id
    FROM e JOIN cartons c ON e.part_no = c.partno AND e.serial_no = c.runningno
)
SELECT *, CAST(to_json({'event_id': event_id, 'whs': whs, 'factory': factory, 'rec_date': rec_date, 'invoice_no': invoice_no,
                       'part_no': part_no, 'serial_no': serial_no, 'lot_no': lot_no, 'case_no': case_no,
                       'shelve': shelve, 'pallet_no': pallet_no, 'on_stock': on_stock,
                       'event_trigger': event_trigger, 'emp_id': emp_id}) AS VARCHAR) AS message
FROM t
