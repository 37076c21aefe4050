-- Events with an identifier that is not exactly empty, with how many they carry.
WITH counted AS (
    SELECT sessionid, CAST(CASE WHEN imei <> '' THEN 1 ELSE 0 END + CASE WHEN mac <> '' THEN 1 ELSE 0 END + CASE WHEN idfa <> '' THEN 1 ELSE 0 END + CASE WHEN openudid <> '' THEN 1 ELSE 0 END + CASE WHEN androidid <> '' THEN 1 ELSE 0 END + CASE WHEN imeimd5 <> '' THEN 1 ELSE 0 END + CASE WHEN macmd5 <> '' THEN 1 ELSE 0 END + CASE WHEN idfamd5 <> '' THEN 1 ELSE 0 END + CASE WHEN openudidmd5 <> '' THEN 1 ELSE 0 END + CASE WHEN androididmd5 <> '' THEN 1 ELSE 0 END + CASE WHEN imeisha1 <> '' THEN 1 ELSE 0 END + CASE WHEN macsha1 <> '' THEN 1 ELSE 0 END + CASE WHEN idfasha1 <> '' THEN 1 ELSE 0 END + CASE WHEN openudidsha1 <> '' THEN 1 ELSE 0 END + CASE WHEN androididsha1 <> '' THEN 1 ELSE 0 END AS INTEGER) AS n_ids FROM ad_events
)
SELECT sessionid, n_ids FROM counted WHERE n_ids > 0
