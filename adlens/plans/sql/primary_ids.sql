-- First non-blank identifier per event, prefixed by its kind; events without one are left out.
WITH ids AS (
    SELECT sessionid,
           coalesce(CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM: ' || imei END,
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
                CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID1: ' || idfasha1 END) AS user_id
    FROM ad_events
)
SELECT sessionid, user_id FROM ids WHERE user_id IS NOT NULL
