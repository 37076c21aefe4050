-- APP plus the app of each event that has one.
WITH kept AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines
), dict AS (
    SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname FROM kept WHERE len(f) >= 5 GROUP BY f[5]
), ev AS (
    SELECT sessionid, coalesce(appid, '') AS appid, coalesce(appname, '') AS appname FROM ad_events
), named AS (
    SELECT ev.sessionid,
           CASE WHEN coalesce(regexp_matches(ev.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN ev.appname
                WHEN coalesce(regexp_matches(ev.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN coalesce(dict.appname, ev.appid) END AS app
    FROM ev LEFT JOIN dict ON dict.appid = ev.appid
)
SELECT sessionid, 'APP' || app AS tag, 1 AS weight FROM named WHERE app IS NOT NULL
