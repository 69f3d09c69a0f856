-- All revisions of each PO line folded into one order line.
WITH d AS (SELECT DISTINCT ON (file_name, line_no) * FROM plan_lines), f AS (
    SELECT biac, bishpc, shiptype, etdtap, pono, partno, count(*) AS revisions,
           max({'u': upddte, 'f': file_name, 'n': line_no, 'b': balqty, 'm': ordermonth, 'r': reasoncd}) AS l,
           min({'u': upddte, 'f': file_name, 'n': line_no, 's': bistdp, 'p': partname, 'd': deleteflg}) AS o
    FROM d GROUP BY ALL
)
SELECT biac, bishpc, shiptype, etdtap, pono, partno, revisions, l.f AS last_file, l.n AS last_line,
       l.b AS balqty, l.m AS ordermonth, CASE WHEN l.r = '' OR l.r IS NULL THEN '-' ELSE l.r END AS reasoncd,
       o.s AS bistdp, o.p AS partname, o.d AS deleteflg,
       CASE WHEN o.s <> 0 THEN round(CAST(l.b AS DECIMAL(38, 6)) / o.s, 3) END AS ctn
FROM f
