-- Oldest pickable stock per part and lot month.
WITH c AS (
    SELECT partno, shelve, CASE WHEN regexp_matches(substr(lotno, 1, 1), '^[0-9]$') THEN (CASE WHEN TRY_CAST(substr(lotno, 1, 1) AS BIGINT) > 2 THEN 2010 ELSE 2020 END) + TRY_CAST(substr(lotno, 1, 1) AS BIGINT) END AS y, substr(lotno, 2, 2) AS mm
    FROM cartons
    WHERE shelve IS NOT NULL
      AND shelve NOT IN ('S-XXX', 'S-PLOUT', 'S-HOLD', 'S-P57', 'S-P58', 'S-P59', 'S-CK1')
), m AS (
    SELECT y AS fifo_year, CAST(y AS VARCHAR) || mm AS fifo_month, partno,
           min(shelve) AS shelve, count(*) AS month_ctn
    FROM c
    WHERE y IS NOT NULL AND regexp_matches(mm, '^(0[1-9]|1[0-2])$')
    GROUP BY ALL
)
SELECT fifo_year, fifo_month, partno, shelve, month_ctn,
       sum(month_ctn) OVER (PARTITION BY partno) AS ctn
FROM m
