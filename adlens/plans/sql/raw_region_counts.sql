-- Parsed raw-log rows per province and city (lines of at least 85 fields, not 84 bare commas).
WITH parsed AS (
    SELECT string_split(line, ',') AS f FROM bid_log_lines
    WHERE len(string_split(line, ',')) >= 85 AND line <> repeat(',', 84)
)
SELECT count(*) AS ct, f[25] AS provincename, f[26] AS cityname FROM parsed GROUP BY f[25], f[26]
