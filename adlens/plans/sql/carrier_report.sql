-- Funnel report by exact carrier name under the report rules.
WITH ev AS (
    SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
           coalesce(networkmannername, '') AS networkmannername, coalesce(ispname, '') AS ispname,
           coalesce(appname, '') AS appname, coalesce(appid, '') AS appid,
           requestdate, adplatformproviderid, devicetype, client,
           requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
    FROM ad_events
)
SELECT ispname,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
FROM ev GROUP BY ispname
