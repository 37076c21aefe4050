-- The 100 largest province and city groups, ties broken by the names in code point order.
WITH ev AS (
    SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
           coalesce(networkmannername, '') AS networkmannername, coalesce(ispname, '') AS ispname,
           coalesce(appname, '') AS appname, coalesce(appid, '') AS appid,
           requestdate, adplatformproviderid, devicetype, client,
           requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
    FROM ad_events
), counts AS (
    SELECT count(*) AS ct, provincename, cityname FROM ev GROUP BY provincename, cityname
)
SELECT CAST(row_number() OVER (ORDER BY ct DESC, provincename COLLATE C, cityname COLLATE C) AS INTEGER) AS rank,
       provincename, cityname, ct
FROM counts
ORDER BY ct DESC, provincename COLLATE C, cityname COLLATE C
LIMIT 100
