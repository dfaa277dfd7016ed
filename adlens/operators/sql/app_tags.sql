-- App tags: the logged name, else the dictionary name, else the anonymous name.
WITH dict AS (
  SELECT f[5] AS appid, max(f[2]) AS dict_appname
  FROM (SELECT string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS f
        FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
u AS (
  SELECT *, coalesce(
    CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imei END,
    CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || mac END,
    CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfa END,
    CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudid END,
    CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AD' || androidid END,
    CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imeimd5 END,
    CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || macmd5 END,
    CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfamd5 END,
    CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudidmd5 END,
    CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AD' || androididmd5 END,
    CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imeisha1 END,
    CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || macsha1 END,
    CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfasha1 END,
    CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudidsha1 END,
    CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AD' || androididsha1 END,
    '其他') AS user_id
  FROM ad_log
)
SELECT u.sessionid, u.user_id,
  'APP' || CASE WHEN coalesce(regexp_matches(u.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN u.appname WHEN d.appid IS NOT NULL THEN d.dict_appname ELSE '其他' END AS tag,
  CAST(1 AS BIGINT) AS weight
FROM u LEFT JOIN dict d ON d.appid = u.appid
