-- Movement from 2022-11-01 12:00 to 2022-12-01 12:00 per book part.
WITH m AS (
    SELECT partno,
           count(*) FILTER (WHERE sysdte BETWEEN TIMESTAMP '2022-11-01 12:00:00' AND TIMESTAMP '2022-12-01 12:00:00') AS received,
           count(*) FILTER (WHERE shelve = 'S-PLOUT'
                            AND sidte BETWEEN TIMESTAMP '2022-11-01 12:00:00' AND TIMESTAMP '2022-12-01 12:00:00') AS issued
    FROM cartons GROUP BY partno
)
SELECT b.part_no AS partno, b.ctn AS opening, coalesce(m.received, 0) AS received, coalesce(m.issued, 0) AS issued
FROM partner_book b LEFT JOIN m ON b.part_no = m.partno
