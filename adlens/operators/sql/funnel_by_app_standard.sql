-- App funnel under the standard rules, blank names looked up in the dictionary.
WITH dict AS (
  SELECT f[5] AS appid, max(f[2]) AS dict_appname
  FROM (SELECT string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS f
        FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
ev AS (
  SELECT CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN l.appname WHEN d.appid IS NOT NULL THEN d.dict_appname ELSE 'unknown' END AS app_name, l.*
  FROM ad_log l LEFT JOIN dict d ON d.appid = l.appid
)
SELECT app_name,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END) AS BIGINT) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 END) AS ad_cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 END) AS ad_payment
FROM ev
GROUP BY app_name
