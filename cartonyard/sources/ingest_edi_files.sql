-- Per landed file: records, accepted, rejected and whether it is loaded.
WITH f AS (
    SELECT path, string_split(path, '/')[-1] AS file_name, content FROM landed_files
), t AS (
    SELECT path, file_name,
           CASE WHEN contains(file_name, 'OES.VCBI') THEN 'ORDERPLAN' ELSE 'RECEIVE' END AS file_type,
           regexp_split_to_array(content, '\r\n|\r|\n') AS l
    FROM f
), ln AS (
    SELECT path, file_name, file_type, unnest(l) AS line, unnest(generate_series(1, len(l))) AS sequence FROM t
), p AS (
    SELECT path, file_name, sequence,
           trim(substr(line, 1, 4)) AS recid,
           trim(substr(line, 5, 1)) AS shiptype,
           trim(substr(line, 6, 8)) AS biac,
           trim(substr(line, 14, 15)) AS pono,
           CASE WHEN regexp_matches(trim(substr(line, 29, 8)), '^[0-9]{8}$') THEN CAST(try_strptime(trim(substr(line, 29, 8)), '%Y%m%d') AS DATE) END AS etdtap,
           trim(substr(line, 37, 25)) AS partno,
           trim(substr(line, 62, 25)) AS partname,
           trim(substr(line, 87, 1)) AS pc,
           trim(substr(line, 88, 1)) AS commercial,
           trim(substr(line, 89, 1)) AS sampleflg,
           CASE WHEN trim(substr(line, 90, 9)) = '' THEN 0 ELSE CASE WHEN regexp_matches(trim(substr(line, 90, 9)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substr(line, 90, 9)) AS BIGINT) END END AS orderorgi,
           CASE WHEN regexp_matches(trim(substr(line, 99, 9)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substr(line, 99, 9)) AS BIGINT) END AS orderround,
           trim(substr(line, 108, 1)) AS firmflg,
           trim(substr(line, 109, 1)) AS shippedflg,
           TRY_CAST(trim(substr(line, 110, 9)) AS DECIMAL(18, 3)) AS shippedqty,
           CASE WHEN regexp_matches(trim(substr(line, 119, 8)), '^[0-9]{8}$') THEN CAST(try_strptime(trim(substr(line, 119, 8)), '%Y%m%d') AS DATE) END AS ordermonth,
           TRY_CAST(trim(substr(line, 127, 9)) AS DECIMAL(18, 3)) AS balqty,
           trim(substr(line, 136, 1)) AS bidrfl,
           trim(substr(line, 137, 1)) AS deleteflg,
           trim(substr(line, 138, 1)) AS ordertype,
           trim(substr(line, 139, 3)) AS reasoncd,
           CASE WHEN regexp_matches(trim(substr(line, 142, 14)), '^[0-9]{14}$') THEN CAST(try_strptime(trim(substr(line, 142, 14)), '%Y%m%d%H%M%S') AS TIMESTAMP) END AS upddte,
           trim(substr(line, 156, 4)) AS carriercode,
           CASE WHEN regexp_matches(trim(substr(line, 160, 1)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substr(line, 160, 1)) AS BIGINT) END AS bioabt,
           trim(substr(line, 161, 1)) AS bicomd,
           TRY_CAST(trim(substr(line, 166, 9)) AS DECIMAL(18, 3)) AS bistdp,
           TRY_CAST(trim(substr(line, 175, 9)) AS DECIMAL(18, 3)) AS binewt,
           TRY_CAST(trim(substr(line, 184, 9)) AS DECIMAL(18, 3)) AS bigrwt,
           trim(substr(line, 193, 8)) AS bishpc,
           trim(substr(line, 201, 2)) AS biivpx,
           trim(substr(line, 203, 6)) AS bisafn,
           TRY_CAST(trim(substr(line, 209, 4)) AS DECIMAL(18, 3)) AS bileng,
           TRY_CAST(trim(substr(line, 213, 4)) AS DECIMAL(18, 3)) AS biwidt,
           TRY_CAST(trim(substr(line, 217, 4)) AS DECIMAL(18, 3)) AS bihigh,
           trim(substr(line, 221, 8)) AS lotno,
           length(line) <> 228
           OR (trim(substr(line, 29, 8)) <> '' AND (CASE WHEN regexp_matches(trim(substr(line, 29, 8)), '^[0-9]{8}$') THEN CAST(try_strptime(trim(substr(line, 29, 8)), '%Y%m%d') AS DATE) END) IS NULL)
           OR (trim(substr(line, 90, 9)) <> '' AND (CASE WHEN trim(substr(line, 90, 9)) = '' THEN 0 ELSE CASE WHEN regexp_matches(trim(substr(line, 90, 9)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substr(line, 90, 9)) AS BIGINT) END END) IS NULL)
           OR (trim(substr(line, 99, 9)) <> '' AND (CASE WHEN regexp_matches(trim(substr(line, 99, 9)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substr(line, 99, 9)) AS BIGINT) END) IS NULL)
           OR (trim(substr(line, 110, 9)) <> '' AND (TRY_CAST(trim(substr(line, 110, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 119, 8)) <> '' AND (CASE WHEN regexp_matches(trim(substr(line, 119, 8)), '^[0-9]{8}$') THEN CAST(try_strptime(trim(substr(line, 119, 8)), '%Y%m%d') AS DATE) END) IS NULL)
           OR (trim(substr(line, 127, 9)) <> '' AND (TRY_CAST(trim(substr(line, 127, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 142, 14)) <> '' AND (CASE WHEN regexp_matches(trim(substr(line, 142, 14)), '^[0-9]{14}$') THEN CAST(try_strptime(trim(substr(line, 142, 14)), '%Y%m%d%H%M%S') AS TIMESTAMP) END) IS NULL)
           OR (trim(substr(line, 160, 1)) <> '' AND (CASE WHEN regexp_matches(trim(substr(line, 160, 1)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substr(line, 160, 1)) AS BIGINT) END) IS NULL)
           OR (trim(substr(line, 166, 9)) <> '' AND (TRY_CAST(trim(substr(line, 166, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 175, 9)) <> '' AND (TRY_CAST(trim(substr(line, 175, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 184, 9)) <> '' AND (TRY_CAST(trim(substr(line, 184, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 209, 4)) <> '' AND (TRY_CAST(trim(substr(line, 209, 4)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 213, 4)) <> '' AND (TRY_CAST(trim(substr(line, 213, 4)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 217, 4)) <> '' AND (TRY_CAST(trim(substr(line, 217, 4)) AS DECIMAL(18, 3))) IS NULL) AS bad
    FROM ln WHERE file_type = 'ORDERPLAN' AND length(line) > 0
), r AS (
    SELECT path, file_name, sequence,
           trim(substr(line, 1, 4)) AS recid,
           trim(substr(line, 5, 12)) AS receivingkey,
           CASE WHEN regexp_matches(trim(substr(line, 17, 10)), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(trim(substr(line, 17, 10)), '%d/%m/%Y') AS DATE) END AS aetodt,
           TRY_CAST(trim(substr(line, 27, 9)) AS DECIMAL(18, 3)) AS plnctn,
           TRY_CAST(trim(substr(line, 36, 9)) AS DECIMAL(18, 3)) AS aetfob,
           TRY_CAST(trim(substr(line, 45, 11)) AS DECIMAL(18, 3)) AS aenewt,
           trim(substr(line, 56, 5)) AS aentun,
           TRY_CAST(trim(substr(line, 61, 11)) AS DECIMAL(18, 3)) AS aegrwt,
           trim(substr(line, 72, 5)) AS aegwun,
           trim(substr(line, 77, 25)) AS partno,
           trim(substr(line, 102, 25)) AS partname,
           TRY_CAST(trim(substr(line, 152, 10)) AS DECIMAL(18, 3)) AS aetarf,
           TRY_CAST(trim(substr(line, 162, 10)) AS DECIMAL(18, 3)) AS aestat,
           TRY_CAST(trim(substr(line, 172, 10)) AS DECIMAL(18, 3)) AS aebrnd,
           TRY_CAST(trim(substr(line, 182, 5)) AS DECIMAL(18, 3)) AS aertnt,
           TRY_CAST(trim(substr(line, 187, 5)) AS DECIMAL(18, 3)) AS aetrty,
           TRY_CAST(trim(substr(line, 192, 5)) AS DECIMAL(18, 3)) AS aesppm,
           TRY_CAST(trim(substr(line, 197, 9)) AS DECIMAL(18, 3)) AS plnqty,
           TRY_CAST(trim(substr(line, 206, 9)) AS DECIMAL(18, 3)) AS aeqty2,
           TRY_CAST(trim(substr(line, 215, 9)) AS DECIMAL(18, 3)) AS aeuntp,
           TRY_CAST(trim(substr(line, 224, 11)) AS DECIMAL(18, 3)) AS aeamot,
           length(line) <> 234
           OR (trim(substr(line, 17, 10)) <> '' AND (CASE WHEN regexp_matches(trim(substr(line, 17, 10)), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(trim(substr(line, 17, 10)), '%d/%m/%Y') AS DATE) END) IS NULL)
           OR (trim(substr(line, 27, 9)) <> '' AND (TRY_CAST(trim(substr(line, 27, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 36, 9)) <> '' AND (TRY_CAST(trim(substr(line, 36, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 45, 11)) <> '' AND (TRY_CAST(trim(substr(line, 45, 11)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 61, 11)) <> '' AND (TRY_CAST(trim(substr(line, 61, 11)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 152, 10)) <> '' AND (TRY_CAST(trim(substr(line, 152, 10)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 162, 10)) <> '' AND (TRY_CAST(trim(substr(line, 162, 10)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 172, 10)) <> '' AND (TRY_CAST(trim(substr(line, 172, 10)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 182, 5)) <> '' AND (TRY_CAST(trim(substr(line, 182, 5)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 187, 5)) <> '' AND (TRY_CAST(trim(substr(line, 187, 5)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 192, 5)) <> '' AND (TRY_CAST(trim(substr(line, 192, 5)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 197, 9)) <> '' AND (TRY_CAST(trim(substr(line, 197, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 206, 9)) <> '' AND (TRY_CAST(trim(substr(line, 206, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 215, 9)) <> '' AND (TRY_CAST(trim(substr(line, 215, 9)) AS DECIMAL(18, 3))) IS NULL)
           OR (trim(substr(line, 224, 11)) <> '' AND (TRY_CAST(trim(substr(line, 224, 11)) AS DECIMAL(18, 3))) IS NULL) AS bad
    FROM ln WHERE file_type = 'RECEIVE' AND length(line) > 0
), c AS (
    SELECT path, count(*) AS records, count(*) FILTER (WHERE NOT bad) AS accepted
    FROM (SELECT path, bad FROM p UNION ALL SELECT path, bad FROM r) GROUP BY path
)
SELECT f.path, f.file_name,
       CASE WHEN contains(f.file_name, 'OES.VCBI') THEN 'ORDERPLAN' ELSE 'RECEIVE' END AS file_type,
       CASE WHEN regexp_extract(f.file_name, '00T(.)', 1) = '4' THEN 'AW' ELSE 'INJ' END AS factory,
       split_part(f.file_name, '.', 1) AS batch_id,
       coalesce(c.records, 0) AS records, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.records, 0) - coalesce(c.accepted, 0) AS rejected,
       f.path = min(f.path) OVER (PARTITION BY f.file_name) AS loaded
FROM f LEFT JOIN c ON f.path = c.path
