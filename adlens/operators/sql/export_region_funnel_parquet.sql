-- Standard funnel per province and city: NULL when no event contributes.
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
FROM ad_log
GROUP BY provincename, cityname
