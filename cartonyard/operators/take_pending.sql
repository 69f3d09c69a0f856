-- The first 100 unmirrored cartons.
SELECT row_number() OVER (ORDER BY upddte NULLS LAST, runningno NULLS LAST) AS pos, runningno, upddte
FROM cartons WHERE is_check IS NOT TRUE
ORDER BY upddte NULLS LAST, runningno NULLS LAST
LIMIT 100
