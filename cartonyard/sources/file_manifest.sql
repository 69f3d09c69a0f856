-- Landed files classified by folder, date, batch id, type and factory.
WITH f AS (SELECT path, string_split(path, '/') AS parts FROM landed_files), n AS (
    SELECT path, parts, regexp_extract(parts[-1], '^[^.]*\.(.*)$', 1) AS name, parts[-1] AS fname FROM f
)
SELECT path, parts[1] AS folder,
       CASE WHEN regexp_matches(parts[-2], '^[0-9]{8}$') THEN CAST(try_strptime(parts[-2], '%Y%m%d') AS DATE) END AS file_date,
       split_part(fname, '.', 1) AS batch_id, name,
       CASE WHEN starts_with(name, 'OES.VCBI') THEN 'ORDERPLAN' ELSE 'RECEIVE' END AS file_type,
       CASE WHEN substr(name, 13, 1) = '4' THEN 'AW' ELSE 'INJ' END AS factory,
       CASE WHEN regexp_matches(name, 'SPL[0-9]{14}')
            THEN CAST(try_strptime(regexp_extract(name, 'SPL([0-9]{14})', 1), '%Y%m%d%H%M%S') AS TIMESTAMP) END AS stamp
FROM n
