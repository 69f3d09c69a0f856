-- Each part's cartons by week from 2022-09-05: stock, receipts still to come, open order lines.
WITH arrived AS (SELECT * FROM cartons WHERE sysdte < TIMESTAMP '2022-09-05'), stock AS (
    SELECT partno, count(*) AS n FROM arrived
    WHERE NOT coalesce(stockquantity <= 0 AND sidte < TIMESTAMP '2022-09-05', false) GROUP BY partno
), heads AS (
    SELECT receivingkey, arg_min({'d': aetodt}, {'f': file_name, 'n': line_no}).d AS day FROM receipt_rows GROUP BY receivingkey
), lines AS (
    SELECT receivingkey, partno, arg_max(plnctn, {'f': file_name, 'n': line_no}) AS planned FROM receipt_rows GROUP BY ALL
), incoming AS (
    SELECT partno, date_trunc('week', greatest(coalesce(day, DATE '2022-09-05'), DATE '2022-09-05'))::DATE AS week,
           planned - (SELECT count(*) FROM arrived a WHERE a.invoiceno = l.receivingkey AND a.partno = l.partno) AS n
    FROM lines l JOIN heads USING (receivingkey)
), folded AS (
    SELECT partno, etdtap, max({'u': upddte, 'f': file_name, 'n': line_no, 'b': balqty}).b AS balance,
           min({'u': upddte, 'f': file_name, 'n': line_no, 's': bistdp, 'd': deleteflg}) AS o
    FROM plan_lines WHERE etdtap >= DATE '2022-09-05' GROUP BY biac, bishpc, shiptype, etdtap, pono, partno
), weeks AS (
    SELECT partno, week, sum(i) AS incoming, CAST(sum(o) AS BIGINT) AS outgoing FROM (
        SELECT partno, week, n AS i, 0 AS o FROM incoming WHERE n > 0 UNION ALL
        SELECT partno, date_trunc('week', etdtap)::DATE, 0, CAST(ceil(round(CAST(balance AS DECIMAL(38, 6)) / o.s, 3)) AS BIGINT)
        FROM folded WHERE o.s <> 0 AND round(CAST(balance AS DECIMAL(38, 6)) / o.s, 3) > 0 AND o.d <> 'D')
    GROUP BY partno, week
), balances AS (
    SELECT w.*, coalesce(n, 0) + sum(incoming - outgoing) OVER (PARTITION BY w.partno ORDER BY week) AS balance
    FROM weeks w LEFT JOIN stock s ON w.partno = s.partno
)
SELECT partno, week, incoming, outgoing, balance,
       balance < 0 AND week = min(week) FILTER (balance < 0) OVER (PARTITION BY partno) AS runs_out
FROM balances
