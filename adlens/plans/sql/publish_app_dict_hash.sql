-- Store content after publishing the dictionary as fields of the map named app_dict.
WITH d AS (
WITH kept AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines
)
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM kept WHERE len(f) >= 5 GROUP BY f[5]
)
SELECT 'app_dict' AS namespace, appid, appname FROM d
