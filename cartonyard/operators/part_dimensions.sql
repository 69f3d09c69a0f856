-- Carton size and weights per ledger from its latest plan with a size.
WITH p AS (
    SELECT partno, CASE WHEN regexp_extract(file_name, '00T([0-9])', 1) = '5' THEN 'INJ' ELSE 'AW' END AS factory,
           max({'u': upddte, 'f': file_name, 'n': line_no, 'w': biwidt, 'l': bileng, 'h': bihigh, 'nw': binewt, 'gw': bigrwt}) AS m
    FROM plan_lines WHERE biwidt > 0 GROUP BY ALL
)
SELECT partno, factory, m.w AS width, m.l AS length, m.h AS height,
       round(m.nw / 1000, 6) AS net_weight, round(m.gw / 1000, 6) AS gross_weight
FROM p
