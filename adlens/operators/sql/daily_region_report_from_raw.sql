-- Region funnel of the rows ingested from the raw lines.
WITH typed AS (
  SELECT
  f[1] AS "sessionid",
  (CASE WHEN coalesce(regexp_matches(f[2], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[2] AS INTEGER), 0) ELSE 0 END) AS "advertisersid",
  (CASE WHEN coalesce(regexp_matches(f[3], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[3] AS INTEGER), 0) ELSE 0 END) AS "adorderid",
  (CASE WHEN coalesce(regexp_matches(f[4], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[4] AS INTEGER), 0) ELSE 0 END) AS "adcreativeid",
  (CASE WHEN coalesce(regexp_matches(f[5], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[5] AS INTEGER), 0) ELSE 0 END) AS "adplatformproviderid",
  f[6] AS "sdkversion",
  f[7] AS "adplatformkey",
  (CASE WHEN coalesce(regexp_matches(f[8], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[8] AS INTEGER), 0) ELSE 0 END) AS "putinmodeltype",
  (CASE WHEN coalesce(regexp_matches(f[9], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[9] AS INTEGER), 0) ELSE 0 END) AS "requestmode",
  (CASE WHEN coalesce(regexp_matches(f[10], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[10], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "adprice",
  (CASE WHEN coalesce(regexp_matches(f[11], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[11], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "adppprice",
  f[12] AS "requestdate",
  f[13] AS "ip",
  f[14] AS "appid",
  f[15] AS "appname",
  f[16] AS "uuid",
  f[17] AS "device",
  (CASE WHEN coalesce(regexp_matches(f[18], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[18] AS INTEGER), 0) ELSE 0 END) AS "client",
  f[19] AS "osversion",
  f[20] AS "density",
  (CASE WHEN coalesce(regexp_matches(f[21], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[21] AS INTEGER), 0) ELSE 0 END) AS "pw",
  (CASE WHEN coalesce(regexp_matches(f[22], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[22] AS INTEGER), 0) ELSE 0 END) AS "ph",
  f[23] AS "long",
  f[24] AS "lat",
  f[25] AS "provincename",
  f[26] AS "cityname",
  (CASE WHEN coalesce(regexp_matches(f[27], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[27] AS INTEGER), 0) ELSE 0 END) AS "ispid",
  f[28] AS "ispname",
  (CASE WHEN coalesce(regexp_matches(f[29], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[29] AS INTEGER), 0) ELSE 0 END) AS "networkmannerid",
  f[30] AS "networkmannername",
  (CASE WHEN coalesce(regexp_matches(f[31], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[31] AS INTEGER), 0) ELSE 0 END) AS "iseffective",
  (CASE WHEN coalesce(regexp_matches(f[32], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[32] AS INTEGER), 0) ELSE 0 END) AS "isbilling",
  (CASE WHEN coalesce(regexp_matches(f[33], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[33] AS INTEGER), 0) ELSE 0 END) AS "adspacetype",
  f[34] AS "adspacetypename",
  (CASE WHEN coalesce(regexp_matches(f[35], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[35] AS INTEGER), 0) ELSE 0 END) AS "devicetype",
  (CASE WHEN coalesce(regexp_matches(f[36], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[36] AS INTEGER), 0) ELSE 0 END) AS "processnode",
  (CASE WHEN coalesce(regexp_matches(f[37], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[37] AS INTEGER), 0) ELSE 0 END) AS "apptype",
  f[38] AS "district",
  (CASE WHEN coalesce(regexp_matches(f[39], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[39] AS INTEGER), 0) ELSE 0 END) AS "paymode",
  (CASE WHEN coalesce(regexp_matches(f[40], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[40] AS INTEGER), 0) ELSE 0 END) AS "isbid",
  (CASE WHEN coalesce(regexp_matches(f[41], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[41], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "bidprice",
  (CASE WHEN coalesce(regexp_matches(f[42], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[42], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "winprice",
  (CASE WHEN coalesce(regexp_matches(f[43], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[43] AS INTEGER), 0) ELSE 0 END) AS "iswin",
  f[44] AS "cur",
  (CASE WHEN coalesce(regexp_matches(f[45], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[45], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "rate",
  (CASE WHEN coalesce(regexp_matches(f[46], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[46], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "cnywinprice",
  f[47] AS "imei",
  f[48] AS "mac",
  f[49] AS "idfa",
  f[50] AS "openudid",
  f[51] AS "androidid",
  f[52] AS "rtbprovince",
  f[53] AS "rtbcity",
  f[54] AS "rtbdistrict",
  f[55] AS "rtbstreet",
  f[56] AS "storeurl",
  f[57] AS "realip",
  (CASE WHEN coalesce(regexp_matches(f[58], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[58] AS INTEGER), 0) ELSE 0 END) AS "isqualityapp",
  (CASE WHEN coalesce(regexp_matches(f[59], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[59], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "bidfloor",
  (CASE WHEN coalesce(regexp_matches(f[60], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[60] AS INTEGER), 0) ELSE 0 END) AS "aw",
  (CASE WHEN coalesce(regexp_matches(f[61], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[61] AS INTEGER), 0) ELSE 0 END) AS "ah",
  f[62] AS "imeimd5",
  f[63] AS "macmd5",
  f[64] AS "idfamd5",
  f[65] AS "openudidmd5",
  f[66] AS "androididmd5",
  f[67] AS "imeisha1",
  f[68] AS "macsha1",
  f[69] AS "idfasha1",
  f[70] AS "openudidsha1",
  f[71] AS "androididsha1",
  f[72] AS "uuidunknow",
  f[73] AS "userid",
  (CASE WHEN coalesce(regexp_matches(f[74], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[74] AS INTEGER), 0) ELSE 0 END) AS "iptype",
  (CASE WHEN coalesce(regexp_matches(f[75], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[75], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "initbidprice",
  (CASE WHEN coalesce(regexp_matches(f[76], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[76], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "adpayment",
  (CASE WHEN coalesce(regexp_matches(f[77], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[77], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "agentrate",
  (CASE WHEN coalesce(regexp_matches(f[78], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[78], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "lomarkrate",
  (CASE WHEN coalesce(regexp_matches(f[79], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[79], '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS "adxrate",
  f[80] AS "title",
  f[81] AS "keywords",
  f[82] AS "tagid",
  f[83] AS "callbackdate",
  f[84] AS "channelid",
  (CASE WHEN coalesce(regexp_matches(f[85], '^[+-]?[0-9]+$'), false) THEN coalesce(TRY_CAST(f[85] AS INTEGER), 0) ELSE 0 END) AS "mediatype"
  FROM (SELECT string_split(line, ',') AS f FROM raw_ad_lines WHERE len(string_split(line, ',')) >= 85)
)
SELECT
  provincename, cityname,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM typed
GROUP BY provincename, cityname
