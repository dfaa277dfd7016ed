-- The seven standard funnel reports of the day in one table.
SELECT 'region' AS dimension, provincename AS key1, cityname AS key2,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM ad_log
GROUP BY provincename, cityname
UNION ALL
SELECT 'carrier' AS dimension, ispname AS key1, CAST(NULL AS VARCHAR) AS key2,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM ad_log
GROUP BY ispname
UNION ALL
SELECT 'network' AS dimension, networkmannername AS key1, CAST(NULL AS VARCHAR) AS key2,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM ad_log
GROUP BY networkmannername
UNION ALL
SELECT 'device_type' AS dimension, CAST(devicetype AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM ad_log
GROUP BY CAST(devicetype AS VARCHAR)
UNION ALL
SELECT 'os' AS dimension, CAST(client AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM ad_log
GROUP BY CAST(client AS VARCHAR)
UNION ALL
SELECT 'media_type' AS dimension, CAST(mediatype AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM ad_log
GROUP BY CAST(mediatype AS VARCHAR)
UNION ALL
SELECT 'channel' AS dimension, CAST(adplatformproviderid AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM ad_log
GROUP BY CAST(adplatformproviderid AS VARCHAR)
