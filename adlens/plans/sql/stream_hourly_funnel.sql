-- Report-rule funnel per clock hour of event time, for rows whose requestdate is exactly yyyy-MM-dd HH:mm:ss.
WITH timed AS (
    SELECT *, try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS t FROM ad_events
    WHERE regexp_matches(requestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
)
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
           CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
           CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
           CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
           CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
           sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
FROM timed WHERE t IS NOT NULL GROUP BY date_trunc('hour', t)
