-- First identifier that is not exactly empty, unprefixed, in raw-ID order.
SELECT sessionid, coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(openudid, ''), nullif(androidid, ''), nullif(imeimd5, ''), nullif(macmd5, ''), nullif(idfamd5, ''), nullif(openudidmd5, ''), nullif(androididmd5, ''), nullif(imeisha1, ''), nullif(macsha1, ''), nullif(idfasha1, ''), nullif(openudidsha1, ''), nullif(androididsha1, '')) AS raw_id FROM ad_events
