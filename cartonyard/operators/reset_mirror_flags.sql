-- Processed flags cleared for cartons received in December 2022.
SELECT runningno,
       CASE WHEN sysdte BETWEEN TIMESTAMP '2022-12-01 00:00:00' AND TIMESTAMP '2022-12-31 23:59:59' THEN false
            ELSE is_check END AS is_check
FROM cartons
