-- Slot, app, channel, device, keyword and region tags of every event that has a primary user ID.
WITH ev AS (
    SELECT * REPLACE (coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
                      coalesce(networkmannername, '') AS networkmannername, coalesce(ispname, '') AS ispname,
                      coalesce(adspacetypename, '') AS adspacetypename, coalesce(appid, '') AS appid,
                      coalesce(appname, '') AS appname)
    FROM ad_events
), kept AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines
), dict AS (
    SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM kept WHERE len(f) >= 5 GROUP BY f[5]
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
                CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID1: ' || idfasha1 END) AS user_id FROM ev) WHERE user_id IS NOT NULL
), items AS (
    SELECT sessionid, user_id, unnest(string_split(coalesce(keywords, ''), '|')) AS item FROM idev
)
SELECT sessionid, user_id, tag, 1 AS weight FROM (
    SELECT sessionid, user_id, 'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END || CAST(adspacetype AS VARCHAR) AS tag FROM idev WHERE adspacetype > 0
    UNION ALL SELECT sessionid, user_id, 'LN' || adspacetypename FROM idev WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
    UNION ALL SELECT idev.sessionid, idev.user_id, 'APP' || CASE WHEN coalesce(regexp_matches(idev.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN idev.appname ELSE coalesce(dict.appname, idev.appid) END
              FROM idev LEFT JOIN dict ON dict.appid = idev.appid WHERE coalesce(regexp_matches(idev.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) OR coalesce(regexp_matches(idev.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
    UNION ALL SELECT sessionid, user_id, 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM idev
    UNION ALL SELECT sessionid, user_id, 'D0001000' || CAST(CASE WHEN client IN (1, 2, 3) THEN client ELSE 4 END AS VARCHAR) FROM idev
    UNION ALL SELECT sessionid, user_id, 'D0002000' || CASE networkmannername WHEN 'WIFI' THEN '1' WHEN '4G' THEN '2' WHEN '3G' THEN '3' WHEN '2G' THEN '4' ELSE '5' END FROM idev
    UNION ALL SELECT sessionid, user_id, 'D0003000' || CASE ispname WHEN '移动' THEN '1' WHEN '联通' THEN '2' WHEN '电信' THEN '3' ELSE '4' END FROM idev
    UNION ALL SELECT sessionid, user_id, 'K' || item FROM items WHERE length(item) BETWEEN 3 AND 8 AND item NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
    UNION ALL SELECT sessionid, user_id, 'ZP' || provincename FROM idev WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
    UNION ALL SELECT sessionid, user_id, 'ZC' || cityname FROM idev WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
)
