-- Events per exact province and city.
WITH ev AS (
    SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
           coalesce(networkmannername, '') AS networkmannername, coalesce(ispname, '') AS ispname,
           coalesce(appname, '') AS appname, coalesce(appid, '') AS appid,
           requestdate, adplatformproviderid, devicetype, client,
           requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
    FROM ad_events
)
SELECT count(cityname) AS ct, provincename, cityname FROM ev GROUP BY provincename, cityname
