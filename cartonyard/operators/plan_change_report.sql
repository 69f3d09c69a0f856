-- What each order-plan file changed for each customer; a first revision changes the balance from nothing.
WITH d AS (SELECT DISTINCT ON (file_name, line_no) * FROM plan_lines), c AS (
    SELECT file_name, bishpc, balqty, row_number() OVER line AS revision, lag(balqty) OVER line AS earlier
    FROM d WINDOW line AS (PARTITION BY biac, bishpc, shiptype, etdtap, pono, partno
                           ORDER BY upddte NULLS FIRST, file_name NULLS FIRST, line_no NULLS FIRST)
)
SELECT file_name, bishpc, count(*) AS records, count(*) FILTER (revision = 1) AS added,
       count(*) FILTER (revision > 1 AND balqty = 0 AND earlier <> 0) AS cancelled,
       count(*) FILTER (revision > 1 AND balqty > earlier AND balqty <> 0) AS raised,
       count(*) FILTER (revision > 1 AND balqty < earlier AND balqty <> 0) AS lowered,
       count(*) FILTER (revision > 1 AND balqty = earlier) AS unchanged,
       sum(balqty - coalesce(earlier, 0)) AS net
FROM c GROUP BY file_name, bishpc
