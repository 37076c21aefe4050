-- App dictionary: tab-split lines of at least 5 fields, app ID field 4, name field 1, last line wins.
WITH kept AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines
)
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM kept WHERE len(f) >= 5 GROUP BY f[5]
