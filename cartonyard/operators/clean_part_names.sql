-- Floor-table part names beside the raw names.
WITH n AS (
    SELECT DISTINCT 'receipt' AS source, partno, partname FROM receipt_rows WHERE partname IS NOT NULL
    UNION
    SELECT DISTINCT 'plan' AS source, partno, partname FROM plan_lines WHERE partname IS NOT NULL
), s AS (
    SELECT *, CASE WHEN partno LIKE '18%' THEN 'AW' ELSE 'INJ' END AS factory,
           regexp_replace(trim(partname), '[''.]', '', 'g') AS t
    FROM n
)
SELECT source, partno, partname, factory,
       CASE WHEN factory = 'AW' AND regexp_matches(t, '^([^ ]+) +([^ ])([^ ]*) +([^ ].*)$')
            THEN CASE WHEN regexp_extract(t, '^([^ ]+) +([^ ])([^ ]*) +([^ ].*)$', 3) <> ''
                      THEN regexp_replace(t, '^([^ ]+) +([^ ])([^ ]*) +([^ ].*)$', '\1 \2.\3 \4')
                      ELSE regexp_replace(t, '^([^ ]+) +([^ ])([^ ]*) +([^ ].*)$', '\1 \2 \4') END
            ELSE t END AS clean
FROM s
