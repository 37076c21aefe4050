-- Operating system, network and carrier codes, three tags per event.
SELECT sessionid, tag, 1 AS weight FROM (
    SELECT sessionid, 'D0001000' || CAST(CASE WHEN client IN (1, 2, 3) THEN client ELSE 4 END AS VARCHAR) AS tag FROM ad_events
    UNION ALL
    SELECT sessionid, 'D0002000' || CASE networkmannername WHEN 'WIFI' THEN '1' WHEN '4G' THEN '2' WHEN '3G' THEN '3' WHEN '2G' THEN '4' ELSE '5' END FROM ad_events
    UNION ALL
    SELECT sessionid, 'D0003000' || CASE ispname WHEN '移动' THEN '1' WHEN '联通' THEN '2' WHEN '电信' THEN '3' ELSE '4' END FROM ad_events
)
