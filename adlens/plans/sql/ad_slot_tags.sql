-- LC plus the positive slot type padded to two digits, LN plus the non-blank slot name.
SELECT sessionid, tag, 1 AS weight FROM (
    SELECT sessionid, 'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END || CAST(adspacetype AS VARCHAR) AS tag
    FROM ad_events WHERE adspacetype > 0
    UNION ALL
    SELECT sessionid, 'LN' || adspacetypename FROM ad_events WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
)
