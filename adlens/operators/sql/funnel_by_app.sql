-- App funnel under the exclusive rules, blank names looked up in the dictionary.
WITH dict AS (
  SELECT f[5] AS appid, max(f[2]) AS dict_appname
  FROM (SELECT string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS f
        FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
ev AS (
  SELECT CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN l.appname WHEN d.appid IS NOT NULL THEN d.dict_appname ELSE 'unknown' END AS app_name,
  coalesce(requestmode, 0) AS rm, coalesce(processnode, 0) AS pn, coalesce(iseffective, 0) AS eff,
  coalesce(isbilling, 0) AS bill, coalesce(isbid, 0) AS bid, coalesce(iswin, 0) AS win,
  coalesce(adorderid, 0) AS ord, coalesce(winprice, 0.0) AS wp, coalesce(adpayment, 0.0) AS ap
  FROM ad_log l LEFT JOIN dict d ON d.appid = l.appid
),
flagged AS (
  SELECT *, (eff = 1 AND bill = 1 AND bid = 1) AS bid_branch,
         (NOT (eff = 1 AND bill = 1 AND bid = 1) AND eff = 1 AND bill = 1 AND win = 1 AND ord <> 0) AS win_branch
  FROM ev
)
SELECT app_name,
  CAST(sum(CASE WHEN rm = 1 AND pn IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN rm = 1 AND pn IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS effective_requests,
  CAST(sum(CASE WHEN rm = 1 AND pn = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN bid_branch OR win_branch THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN win_branch THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN rm = 2 AND eff = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN rm = 3 AND eff = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  sum(CASE WHEN win_branch THEN wp / 1000.0 ELSE 0.0 END) AS ad_cost,
  sum(CASE WHEN win_branch THEN ap / 1000.0 ELSE 0.0 END) AS ad_payment
FROM flagged
GROUP BY app_name
