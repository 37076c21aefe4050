-- Trimmed app dictionary: trailing empty fields dropped, fields trimmed of characters up to U+0020.
WITH lines AS (
    SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_dict_lines
), kept AS (
    SELECT line_no,
           regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appid,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appname
    FROM lines WHERE len(f) >= 5
)
SELECT appid, arg_max(appname, line_no) AS appname FROM kept GROUP BY appid
