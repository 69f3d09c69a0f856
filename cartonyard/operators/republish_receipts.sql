-- Receipt lines published over those that the floor holds.
WITH l AS (
    SELECT receivingkey, partno, max({'f': file_name, 'n': line_no, 'c': plnctn}).c AS plan
    FROM receipt_rows GROUP BY ALL
), f AS (SELECT DISTINCT ON (receivingkey, partno) * FROM floor_lines), d AS (
    SELECT 'BD' || CAST(year(max(sysdte)) % 10 AS VARCHAR) || strftime(max(sysdte), '%m%d') AS day FROM floor_lines
), top AS (
    SELECT coalesce(max(CAST(substr(rvmanagingno, 8) AS BIGINT)), 0) AS n FROM floor_lines, d WHERE rvmanagingno LIKE day || '%'
), j AS (
    SELECT receivingkey, partno,
           CASE WHEN f.partno IS NULL THEN 'new' WHEN l.partno IS NULL THEN 'kept'
                WHEN recctn > 0 THEN 'updated' ELSE 'replaced' END AS action,
           CASE WHEN l.partno IS NULL THEN plnctn ELSE plan END AS plnctn, recctn, rvmanagingno
    FROM l FULL JOIN f USING (receivingkey, partno)
), n AS (
    SELECT *, action IN ('new', 'replaced') AS fresh,
           row_number() OVER (PARTITION BY action IN ('new', 'replaced') ORDER BY receivingkey, partno) AS place
    FROM j
)
SELECT receivingkey, partno, action, plnctn, CASE WHEN fresh THEN 0 ELSE recctn END AS recctn,
       CASE WHEN fresh THEN day || format('{:06d}', top.n + place) ELSE rvmanagingno END AS managing_no,
       sum(plnctn) OVER (PARTITION BY receivingkey) AS header_plnctn
FROM n, d, top
