-- All seven dimension reports as one table: report name, first key, second key, measures.
WITH ev AS (
    SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
           coalesce(networkmannername, '') AS networkmannername, coalesce(ispname, '') AS ispname,
           coalesce(appname, '') AS appname, coalesce(appid, '') AS appid,
           adplatformproviderid, devicetype, client,
           requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
    FROM ad_events
), lines AS (
    SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_dict_lines
), kept AS (
    SELECT line_no,
           regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appid,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appname
    FROM lines WHERE len(f) >= 5
), dict AS (
    SELECT appid, arg_max(appname, line_no) AS dict_name FROM kept GROUP BY appid
), named AS (
    SELECT ev.*, CASE WHEN ev.appname <> '' THEN ev.appname ELSE coalesce(dict.dict_name, '其他') END AS app
    FROM ev LEFT JOIN dict ON ev.appname = '' AND ev.appid = dict.appid
)
SELECT 'location' AS report, provincename AS dim1, cityname AS dim2,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
           CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
    FROM named GROUP BY provincename, cityname
UNION ALL
SELECT 'channel' AS report, CAST(adplatformproviderid AS VARCHAR) AS dim1, '' AS dim2,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
           CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
    FROM named GROUP BY adplatformproviderid
UNION ALL
SELECT 'device' AS report, CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS dim1, CAST(devicetype AS VARCHAR) AS dim2,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
           CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
    FROM named GROUP BY devicetype
UNION ALL
SELECT 'network' AS report, networkmannername AS dim1, '' AS dim2,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
           CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
    FROM named GROUP BY networkmannername
UNION ALL
SELECT 'carrier' AS report, ispname AS dim1, '' AS dim2,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
           CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
    FROM named GROUP BY ispname
UNION ALL
SELECT 'os' AS report, CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其他' END AS dim1, CAST(client AS VARCHAR) AS dim2,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
           CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
    FROM named GROUP BY client
UNION ALL
SELECT 'media' AS report, app AS dim1, '' AS dim2,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
           CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
    FROM named GROUP BY app
