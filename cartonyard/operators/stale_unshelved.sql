-- Unshelved cartons last touched before 2022-12-15, oldest lot month first.
WITH c AS (
    SELECT runningno, partno, lotno, upddte, CASE WHEN regexp_matches(substr(lotno, 1, 1), '^[0-9]$') THEN (CASE WHEN TRY_CAST(substr(lotno, 1, 1) AS BIGINT) > 2 THEN 2010 ELSE 2020 END) + TRY_CAST(substr(lotno, 1, 1) AS BIGINT) END AS y, substr(lotno, 2, 2) AS mm
    FROM cartons
    WHERE shelve = 'SNON' AND CAST(upddte AS DATE) < DATE '2022-12-15'
), d AS (
    SELECT *, CASE WHEN y IS NOT NULL AND regexp_matches(mm, '^(0[1-9]|1[0-2])$')
                   THEN CAST(y AS VARCHAR) || mm END AS fifo_month
    FROM c
)
SELECT row_number() OVER (ORDER BY fifo_month NULLS LAST, partno NULLS LAST, lotno NULLS LAST, runningno) AS pos,
       runningno, partno, lotno, fifo_month, upddte
FROM d
