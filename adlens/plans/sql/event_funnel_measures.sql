-- Two rows per event, one per rule set, with the nine measures of that event.
WITH m AS (
    SELECT sessionid, 'report' AS rules, CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END,
           CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END,
           CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END,
           CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END,
           CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END,
           CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END,
           CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END,
           CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice / 1000.0 ELSE 0 END,
           CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment / 1000.0 ELSE 0 END FROM ad_events
    UNION ALL
    SELECT sessionid, 'sql', CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END,
           CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END,
           CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END,
           CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END,
           CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END,
           CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END,
           CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END,
           CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 ELSE 0 END,
           CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 ELSE 0 END FROM ad_events
)
SELECT sessionid, rules,
       CAST(#3 AS BIGINT) AS raw_requests, CAST(#4 AS BIGINT) AS valid_requests,
       CAST(#5 AS BIGINT) AS ad_requests, CAST(#6 AS BIGINT) AS bids, CAST(#7 AS BIGINT) AS wins,
       CAST(#8 AS BIGINT) AS impressions, CAST(#9 AS BIGINT) AS clicks,
       CAST(#10 AS DOUBLE) AS spend, CAST(#11 AS DOUBLE) AS cost
FROM m
