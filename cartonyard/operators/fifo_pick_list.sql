-- The hot part's cartons on visible shelves, oldest lot month first.
WITH c AS (
    SELECT partno, lotno, runningno, shelve, palletno, CASE WHEN regexp_matches(substr(lotno, 1, 1), '^[0-9]$') THEN (CASE WHEN TRY_CAST(substr(lotno, 1, 1) AS BIGINT) > 2 THEN 2010 ELSE 2020 END) + TRY_CAST(substr(lotno, 1, 1) AS BIGINT) END AS y, substr(lotno, 2, 2) AS mm
    FROM cartons
    WHERE partno = '7150-0A001' AND shelve IS NOT NULL AND shelve NOT IN ('S-XXX', 'S-PLOUT')
), d AS (
    SELECT *, CAST(y AS VARCHAR) || mm AS fifo_month FROM c
    WHERE y IS NOT NULL AND regexp_matches(mm, '^(0[1-9]|1[0-2])$')
)
SELECT row_number() OVER (ORDER BY fifo_month, partno, lotno NULLS LAST, runningno) AS pos,
       fifo_month, partno, lotno, runningno, shelve, palletno
FROM d
