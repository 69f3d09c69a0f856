-- Three ordered repairs of carton states.
WITH r1 AS (
    SELECT runningno, stockquantity, shelve, tapkanbanid,
           CASE WHEN stockquantity > 0 AND sidte IS NOT NULL THEN shelve ELSE reclocate END AS reclocate,
           CASE WHEN stockquantity > 0 AND sidte IS NOT NULL THEN NULL ELSE sidte END AS sidte,
           CASE WHEN stockquantity > 0 AND sidte IS NOT NULL THEN NULL ELSE sino END AS sino,
           CASE WHEN stockquantity > 0 AND sidte IS NOT NULL THEN NULL ELSE siid END AS siid
    FROM cartons
), r2 AS (
    SELECT runningno, shelve, tapkanbanid, sidte, sino, siid,
           CASE WHEN shelve = 'S-CK1' THEN CAST(0 AS DECIMAL(18, 3)) ELSE stockquantity END AS stockquantity,
           CASE WHEN shelve = 'S-CK1' THEN shelve ELSE reclocate END AS reclocate
    FROM r1
), r3 AS (
    SELECT *, stockquantity > 0 AND shelve = 'S-PLOUT' AND tapkanbanid IS NULL AS hit FROM r2
)
SELECT runningno, stockquantity,
       CASE WHEN hit THEN 'S-STOCK' ELSE shelve END AS shelve,
       CASE WHEN hit THEN shelve ELSE reclocate END AS reclocate,
       CASE WHEN hit THEN NULL ELSE sidte END AS sidte,
       CASE WHEN hit THEN NULL ELSE sino END AS sino,
       CASE WHEN hit THEN NULL ELSE siid END AS siid
FROM r3
