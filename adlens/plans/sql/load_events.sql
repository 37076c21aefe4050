-- The typed event table with NULL text and numbers set to their sentinels.
SELECT coalesce(sessionid, '') AS sessionid,
       coalesce(advertisersid, 0) AS advertisersid,
       coalesce(adorderid, 0) AS adorderid,
       coalesce(adcreativeid, 0) AS adcreativeid,
       coalesce(adplatformproviderid, 0) AS adplatformproviderid,
       coalesce(sdkversion, '') AS sdkversion,
       coalesce(adplatformkey, '') AS adplatformkey,
       coalesce(putinmodeltype, 0) AS putinmodeltype,
       coalesce(requestmode, 0) AS requestmode,
       coalesce(adprice, 0.0) AS adprice,
       coalesce(adppprice, 0.0) AS adppprice,
       coalesce(requestdate, '') AS requestdate,
       coalesce(ip, '') AS ip,
       coalesce(appid, '') AS appid,
       coalesce(appname, '') AS appname,
       coalesce(uuid, '') AS uuid,
       coalesce(device, '') AS device,
       coalesce(client, 0) AS client,
       coalesce(osversion, '') AS osversion,
       coalesce(density, '') AS density,
       coalesce(pw, 0) AS pw,
       coalesce(ph, 0) AS ph,
       coalesce(long, '') AS long,
       coalesce(lat, '') AS lat,
       coalesce(provincename, '') AS provincename,
       coalesce(cityname, '') AS cityname,
       coalesce(ispid, 0) AS ispid,
       coalesce(ispname, '') AS ispname,
       coalesce(networkmannerid, 0) AS networkmannerid,
       coalesce(networkmannername, '') AS networkmannername,
       coalesce(iseffective, 0) AS iseffective,
       coalesce(isbilling, 0) AS isbilling,
       coalesce(adspacetype, 0) AS adspacetype,
       coalesce(adspacetypename, '') AS adspacetypename,
       coalesce(devicetype, 0) AS devicetype,
       coalesce(processnode, 0) AS processnode,
       coalesce(apptype, 0) AS apptype,
       coalesce(district, '') AS district,
       coalesce(paymode, 0) AS paymode,
       coalesce(isbid, 0) AS isbid,
       coalesce(bidprice, 0.0) AS bidprice,
       coalesce(winprice, 0.0) AS winprice,
       coalesce(iswin, 0) AS iswin,
       coalesce(cur, '') AS cur,
       coalesce(rate, 0.0) AS rate,
       coalesce(cnywinprice, 0.0) AS cnywinprice,
       coalesce(imei, '') AS imei,
       coalesce(mac, '') AS mac,
       coalesce(idfa, '') AS idfa,
       coalesce(openudid, '') AS openudid,
       coalesce(androidid, '') AS androidid,
       coalesce(rtbprovince, '') AS rtbprovince,
       coalesce(rtbcity, '') AS rtbcity,
       coalesce(rtbdistrict, '') AS rtbdistrict,
       coalesce(rtbstreet, '') AS rtbstreet,
       coalesce(storeurl, '') AS storeurl,
       coalesce(realip, '') AS realip,
       coalesce(isqualityapp, 0) AS isqualityapp,
       coalesce(bidfloor, 0.0) AS bidfloor,
       coalesce(aw, 0) AS aw,
       coalesce(ah, 0) AS ah,
       coalesce(imeimd5, '') AS imeimd5,
       coalesce(macmd5, '') AS macmd5,
       coalesce(idfamd5, '') AS idfamd5,
       coalesce(openudidmd5, '') AS openudidmd5,
       coalesce(androididmd5, '') AS androididmd5,
       coalesce(imeisha1, '') AS imeisha1,
       coalesce(macsha1, '') AS macsha1,
       coalesce(idfasha1, '') AS idfasha1,
       coalesce(openudidsha1, '') AS openudidsha1,
       coalesce(androididsha1, '') AS androididsha1,
       coalesce(uuidunknow, '') AS uuidunknow,
       coalesce(userid, '') AS userid,
       coalesce(iptype, 0) AS iptype,
       coalesce(initbidprice, 0.0) AS initbidprice,
       coalesce(adpayment, 0.0) AS adpayment,
       coalesce(agentrate, 0.0) AS agentrate,
       coalesce(lomarkrate, 0.0) AS lomarkrate,
       coalesce(adxrate, 0.0) AS adxrate,
       coalesce(title, '') AS title,
       coalesce(keywords, '') AS keywords,
       coalesce(tagid, '') AS tagid,
       coalesce(callbackdate, '') AS callbackdate,
       coalesce(channelid, '') AS channelid,
       coalesce(mediatype, 0) AS mediatype
FROM ad_events
