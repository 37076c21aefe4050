-- Per raw identifier funnel from the parsed raw log under the sql rules.
WITH parsed AS (
    SELECT string_split(line, ',') AS f FROM bid_log_lines
    WHERE len(string_split(line, ',')) >= 85 AND line <> repeat(',', 84)
), typed AS (
    SELECT CASE WHEN regexp_matches(f[9], '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(f[9] AS INTEGER), 0) ELSE 0 END AS requestmode,
           CASE WHEN regexp_matches(f[36], '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(f[36] AS INTEGER), 0) ELSE 0 END AS processnode,
           CASE WHEN regexp_matches(f[31], '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(f[31] AS INTEGER), 0) ELSE 0 END AS iseffective,
           CASE WHEN regexp_matches(f[32], '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(f[32] AS INTEGER), 0) ELSE 0 END AS isbilling,
           CASE WHEN regexp_matches(f[40], '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(f[40] AS INTEGER), 0) ELSE 0 END AS isbid,
           CASE WHEN regexp_matches(f[43], '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(f[43] AS INTEGER), 0) ELSE 0 END AS iswin,
           CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(f[3] AS INTEGER), 0) ELSE 0 END AS adorderid,
           CASE WHEN regexp_matches(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS winprice,
           CASE WHEN regexp_matches(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adpayment,
           coalesce(nullif(f[47], ''), nullif(f[48], ''), nullif(f[49], ''), nullif(f[50], ''), nullif(f[51], ''), nullif(f[62], ''), nullif(f[63], ''), nullif(f[64], ''), nullif(f[65], ''), nullif(f[66], ''), nullif(f[67], ''), nullif(f[68], ''), nullif(f[69], ''), nullif(f[70], ''), nullif(f[71], '')) AS raw_id
    FROM parsed
)
SELECT raw_id,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice ELSE 0 END) / 1000.0 AS spend,
       sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment ELSE 0 END) / 1000.0 AS cost
FROM typed GROUP BY raw_id
