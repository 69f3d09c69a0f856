-- Production year and FIFO month of each carton.
WITH c AS (SELECT runningno, lotno, CASE WHEN regexp_matches(substr(lotno, 1, 1), '^[0-9]$') THEN (CASE WHEN TRY_CAST(substr(lotno, 1, 1) AS BIGINT) > 2 THEN 2010 ELSE 2020 END) + TRY_CAST(substr(lotno, 1, 1) AS BIGINT) END AS fifo_year, substr(lotno, 2, 2) AS mm FROM cartons)
SELECT runningno, lotno, fifo_year,
       CASE WHEN fifo_year IS NOT NULL AND regexp_matches(mm, '^(0[1-9]|1[0-2])$')
            THEN CAST(fifo_year AS VARCHAR) || mm END AS fifo_month
FROM c
