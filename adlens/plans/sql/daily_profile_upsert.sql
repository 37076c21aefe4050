-- The profile store after writing the 2026-03-05 profiles: new cells replace, other stored rows stay.
WITH ev AS (
    SELECT * REPLACE (coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
                      coalesce(networkmannername, '') AS networkmannername, coalesce(ispname, '') AS ispname,
                      coalesce(adspacetypename, '') AS adspacetypename, coalesce(appid, '') AS appid,
                      coalesce(appname, '') AS appname)
    FROM ad_events
), evn AS (
    SELECT *, row_number() OVER () AS rn FROM ev
), parsed AS (
    SELECT sessionid, rn, CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS lon, CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS lat FROM evn
), located AS (
    SELECT * FROM parsed WHERE lon BETWEEN 73 AND 135 AND lat BETWEEN 3 AND 54
), gridded AS (
    SELECT *, CASE WHEN lon < (-180.0) + CAST(least(1048575, greatest(0, CAST(floor((lon - (-180.0)) / 0.00034332275390625) AS BIGINT))) AS DOUBLE) * 0.00034332275390625 AND least(1048575, greatest(0, CAST(floor((lon - (-180.0)) / 0.00034332275390625) AS BIGINT))) > 0 THEN least(1048575, greatest(0, CAST(floor((lon - (-180.0)) / 0.00034332275390625) AS BIGINT))) - 1 WHEN lon >= (-180.0) + CAST(least(1048575, greatest(0, CAST(floor((lon - (-180.0)) / 0.00034332275390625) AS BIGINT))) + 1 AS DOUBLE) * 0.00034332275390625 AND least(1048575, greatest(0, CAST(floor((lon - (-180.0)) / 0.00034332275390625) AS BIGINT))) < 1048575 THEN least(1048575, greatest(0, CAST(floor((lon - (-180.0)) / 0.00034332275390625) AS BIGINT))) + 1 ELSE least(1048575, greatest(0, CAST(floor((lon - (-180.0)) / 0.00034332275390625) AS BIGINT))) END AS gx, CASE WHEN lat < (-90.0) + CAST(least(1048575, greatest(0, CAST(floor((lat - (-90.0)) / 0.000171661376953125) AS BIGINT))) AS DOUBLE) * 0.000171661376953125 AND least(1048575, greatest(0, CAST(floor((lat - (-90.0)) / 0.000171661376953125) AS BIGINT))) > 0 THEN least(1048575, greatest(0, CAST(floor((lat - (-90.0)) / 0.000171661376953125) AS BIGINT))) - 1 WHEN lat >= (-90.0) + CAST(least(1048575, greatest(0, CAST(floor((lat - (-90.0)) / 0.000171661376953125) AS BIGINT))) + 1 AS DOUBLE) * 0.000171661376953125 AND least(1048575, greatest(0, CAST(floor((lat - (-90.0)) / 0.000171661376953125) AS BIGINT))) < 1048575 THEN least(1048575, greatest(0, CAST(floor((lat - (-90.0)) / 0.000171661376953125) AS BIGINT))) + 1 ELSE least(1048575, greatest(0, CAST(floor((lat - (-90.0)) / 0.000171661376953125) AS BIGINT))) END AS gy FROM located
), cells AS (
    SELECT sessionid, rn, lon, lat, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((gx >> 19) & 1) << 4) + (((gy >> 19) & 1) << 3) + (((gx >> 18) & 1) << 2) + (((gy >> 18) & 1) << 1) + (((gx >> 17) & 1) << 0) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((gy >> 17) & 1) << 4) + (((gx >> 16) & 1) << 3) + (((gy >> 16) & 1) << 2) + (((gx >> 15) & 1) << 1) + (((gy >> 15) & 1) << 0) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((gx >> 14) & 1) << 4) + (((gy >> 14) & 1) << 3) + (((gx >> 13) & 1) << 2) + (((gy >> 13) & 1) << 1) + (((gx >> 12) & 1) << 0) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((gy >> 12) & 1) << 4) + (((gx >> 11) & 1) << 3) + (((gy >> 11) & 1) << 2) + (((gx >> 10) & 1) << 1) + (((gy >> 10) & 1) << 0) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((gx >> 9) & 1) << 4) + (((gy >> 9) & 1) << 3) + (((gx >> 8) & 1) << 2) + (((gy >> 8) & 1) << 1) + (((gx >> 7) & 1) << 0) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((gy >> 7) & 1) << 4) + (((gx >> 6) & 1) << 3) + (((gy >> 6) & 1) << 2) + (((gx >> 5) & 1) << 1) + (((gy >> 5) & 1) << 0) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((gx >> 4) & 1) << 4) + (((gy >> 4) & 1) << 3) + (((gx >> 3) & 1) << 2) + (((gy >> 3) & 1) << 1) + (((gx >> 2) & 1) << 0) AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((gy >> 2) & 1) << 4) + (((gx >> 1) & 1) << 3) + (((gy >> 1) & 1) << 2) + (((gx >> 0) & 1) << 1) + (((gy >> 0) & 1) << 0) AS INTEGER) + 1, 1) AS geohash FROM gridded
), cache AS (
    SELECT geohash, CASE WHEN areas IS NULL THEN NULL
                         ELSE list_filter(string_split(areas, ','), lambda a: a <> '') END AS areas
    FROM area_cache
), idev AS (
    SELECT * FROM (SELECT *, coalesce(CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM: ' || imei END,
                CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC: ' || mac END,
                CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OPEN: ' || openudid END,
                CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ANDR: ' || androidid END,
                CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID: ' || idfa END,
                CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM5: ' || imeimd5 END,
                CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC5: ' || macmd5 END,
                CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OPEN5: ' || openudidmd5 END,
                CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ANDR5: ' || androididmd5 END,
                CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID5: ' || idfamd5 END,
                CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM1: ' || imeisha1 END,
                CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC1: ' || macsha1 END,
                CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OPEN1: ' || openudidsha1 END,
                CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ANDR1: ' || androididsha1 END,
                CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID1: ' || idfasha1 END) AS user_id FROM evn) WHERE user_id IS NOT NULL
), items AS (
    SELECT user_id, unnest(string_split(coalesce(keywords, ''), '|')) AS item FROM idev
), tags AS (
    SELECT user_id, 'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END || CAST(adspacetype AS VARCHAR) AS tag FROM idev WHERE adspacetype > 0
    UNION ALL SELECT user_id, 'LN' || adspacetypename FROM idev WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
    UNION ALL SELECT user_id, 'D0001000' || CAST(CASE WHEN client IN (1, 2, 3) THEN client ELSE 4 END AS VARCHAR) FROM idev
    UNION ALL SELECT user_id, 'D0002000' || CASE networkmannername WHEN 'WIFI' THEN '1' WHEN '4G' THEN '2' WHEN '3G' THEN '3' WHEN '2G' THEN '4' ELSE '5' END FROM idev
    UNION ALL SELECT user_id, 'D0003000' || CASE ispname WHEN '移动' THEN '1' WHEN '联通' THEN '2' WHEN '电信' THEN '3' ELSE '4' END FROM idev
    UNION ALL SELECT user_id, 'K' || item FROM items WHERE length(item) BETWEEN 3 AND 8 AND item NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
    UNION ALL SELECT user_id, 'ZP' || provincename FROM idev WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
    UNION ALL SELECT user_id, 'ZC' || cityname FROM idev WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
    UNION ALL SELECT idev.user_id, unnest(cache.areas) FROM idev JOIN cells ON cells.sessionid = idev.sessionid AND cells.rn = idev.rn
              JOIN cache ON cache.geohash = cells.geohash WHERE cache.areas IS NOT NULL
), prof AS (
    SELECT user_id, tag, count(*) AS weight FROM tags GROUP BY user_id, tag
), new_cells AS (
    SELECT user_id, '2026-03-05' AS day,
           string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag COLLATE C) AS tags
    FROM prof GROUP BY user_id
), seed AS (
    SELECT DISTINCT user_id, day, tags FROM profile_store
)
SELECT user_id, day, tags FROM seed
WHERE (user_id, day) NOT IN (SELECT (user_id, day) FROM new_cells)
UNION ALL
SELECT user_id, day, tags FROM new_cells
