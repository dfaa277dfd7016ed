-- One profile text per user for 2026-03-14, tags in code-point order.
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
),
located AS (
  SELECT sessionid, user_id, (CASE WHEN coalesce(regexp_matches("long", '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace("long", '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS lon_deg, (CASE WHEN coalesce(regexp_matches(lat, '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS lat_deg
  FROM u
),
inbox AS (
  SELECT sessionid, user_id, lon_deg, lat_deg, least(greatest(CASE WHEN lon_deg < -180.0 + CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) * 0.010986328125 THEN CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) - 1 WHEN lon_deg >= -180.0 + (CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) + 1) * 0.010986328125 THEN CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) + 1 ELSE CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) END, 0), 32767) AS gx, least(greatest(CASE WHEN lat_deg < -90.0 + CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) * 0.0054931640625 THEN CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) - 1 WHEN lat_deg >= -90.0 + (CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) + 1) * 0.0054931640625 THEN CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) + 1 ELSE CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) END, 0), 32767) AS gy
  FROM located
  WHERE lon_deg BETWEEN 73 AND 136 AND lat_deg BETWEEN 3 AND 54
),
cells AS (
  SELECT sessionid, user_id, lon_deg, lat_deg,
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 14) & 1) << 4) | ((((gy) >> 14) & 1) << 3) | ((((gx) >> 13) & 1) << 2) | ((((gy) >> 13) & 1) << 1) | ((((gx) >> 12) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 12) & 1) << 4) | ((((gx) >> 11) & 1) << 3) | ((((gy) >> 11) & 1) << 2) | ((((gx) >> 10) & 1) << 1) | ((((gy) >> 10) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 9) & 1) << 4) | ((((gy) >> 9) & 1) << 3) | ((((gx) >> 8) & 1) << 2) | ((((gy) >> 8) & 1) << 1) | ((((gx) >> 7) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 7) & 1) << 4) | ((((gx) >> 6) & 1) << 3) | ((((gy) >> 6) & 1) << 2) | ((((gx) >> 5) & 1) << 1) | ((((gy) >> 5) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 4) & 1) << 4) | ((((gy) >> 4) & 1) << 3) | ((((gx) >> 3) & 1) << 2) | ((((gy) >> 3) & 1) << 1) | ((((gx) >> 2) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 2) & 1) << 4) | ((((gx) >> 1) & 1) << 3) | ((((gy) >> 1) & 1) << 2) | ((((gx) >> 0) & 1) << 1) | ((((gy) >> 0) & 1) << 0)) AS INTEGER) + 1, 1) AS geohash
  FROM inbox
),
cache AS (
  SELECT geohash, areas FROM (
    SELECT geohash, list_filter(string_split(areas_text, ','), lambda x: coalesce(regexp_matches(x, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)) AS areas
    FROM area_cache)
  WHERE len(areas) > 0
),
valid AS (
  SELECT doc_id, lon_deg, lat_deg, body FROM geo_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    -- DuckDB accepts trailing commas; strict JSON does not.
    AND NOT regexp_matches(body, ',\s*[\]}]')
    AND coalesce(TRY_CAST(json_extract_string(body, '$.status') AS INTEGER), 0) <> 0
    AND coalesce(json_type(body, '$.regeocode') = 'OBJECT', false)
),
areas AS (
  SELECT g.doc_id,
    CASE WHEN v.doc_id IS NOT NULL
              AND coalesce(json_type(g.body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY', false)
         THEN list_filter(
                list_transform(json_extract(g.body, '$.regeocode.addressComponent.businessAreas[*]'),
                  lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name') END),
                lambda n: coalesce(regexp_matches(n, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))
         ELSE CAST([] AS VARCHAR[]) END AS areas
  FROM geo_responses g LEFT JOIN valid v ON v.doc_id = g.doc_id
),
answered AS (
  SELECT a.doc_id, a.areas, g.lon_deg, g.lat_deg, least(greatest(CASE WHEN lon_deg < -180.0 + CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) * 0.010986328125 THEN CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) - 1 WHEN lon_deg >= -180.0 + (CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) + 1) * 0.010986328125 THEN CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) + 1 ELSE CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) END, 0), 32767) AS gx, least(greatest(CASE WHEN lat_deg < -90.0 + CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) * 0.0054931640625 THEN CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) - 1 WHEN lat_deg >= -90.0 + (CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) + 1) * 0.0054931640625 THEN CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) + 1 ELSE CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) END, 0), 32767) AS gy
  FROM areas a JOIN geo_responses g ON g.doc_id = a.doc_id
  WHERE len(a.areas) > 0 AND g.lon_deg IS NOT NULL AND g.lat_deg IS NOT NULL
),
by_cell AS (
  SELECT geohash, arg_min(areas, doc_id) AS areas FROM (
    SELECT doc_id, areas, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 14) & 1) << 4) | ((((gy) >> 14) & 1) << 3) | ((((gx) >> 13) & 1) << 2) | ((((gy) >> 13) & 1) << 1) | ((((gx) >> 12) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 12) & 1) << 4) | ((((gx) >> 11) & 1) << 3) | ((((gy) >> 11) & 1) << 2) | ((((gx) >> 10) & 1) << 1) | ((((gy) >> 10) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 9) & 1) << 4) | ((((gy) >> 9) & 1) << 3) | ((((gx) >> 8) & 1) << 2) | ((((gy) >> 8) & 1) << 1) | ((((gx) >> 7) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 7) & 1) << 4) | ((((gx) >> 6) & 1) << 3) | ((((gy) >> 6) & 1) << 2) | ((((gx) >> 5) & 1) << 1) | ((((gy) >> 5) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 4) & 1) << 4) | ((((gy) >> 4) & 1) << 3) | ((((gx) >> 3) & 1) << 2) | ((((gy) >> 3) & 1) << 1) | ((((gx) >> 2) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 2) & 1) << 4) | ((((gx) >> 1) & 1) << 3) | ((((gy) >> 1) & 1) << 2) | ((((gx) >> 0) & 1) << 1) | ((((gy) >> 0) & 1) << 0)) AS INTEGER) + 1, 1) AS geohash FROM answered)
  GROUP BY geohash
),
missing AS (
  SELECT DISTINCT c.geohash FROM cells c
  WHERE NOT EXISTS (SELECT 1 FROM cache k WHERE k.geohash = c.geohash)
),
resolved AS (
  SELECT m.geohash, b.areas FROM missing m LEFT JOIN by_cell b ON b.geohash = m.geohash
),
area_tags AS (
  SELECT sessionid, user_id, unnest(areas) AS tag FROM (
    SELECT c.sessionid, c.user_id, coalesce(k.areas, r.areas) AS areas
    FROM cells c LEFT JOIN cache k ON k.geohash = c.geohash LEFT JOIN resolved r ON r.geohash = c.geohash)
  WHERE areas IS NOT NULL
),
all_tags AS (
  SELECT sessionid, user_id,
    CASE WHEN coalesce(adspacetype, 0) > 9 THEN 'LC' || CAST(coalesce(adspacetype, 0) AS VARCHAR) ELSE 'LC0' || CAST(coalesce(adspacetype, 0) AS VARCHAR) END AS tag, 'slot' AS family
  FROM u
  UNION ALL
  SELECT sessionid, user_id, 'LN' || adspacetypename, 'slot' FROM u WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL
  SELECT u.sessionid, u.user_id,
    'APP' || CASE WHEN coalesce(regexp_matches(u.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN u.appname WHEN d.appid IS NOT NULL THEN d.dict_appname ELSE '其他' END,
    'app'
  FROM u LEFT JOIN dict d ON d.appid = u.appid
  UNION ALL
  SELECT sessionid, user_id, tag, 'area' FROM area_tags
  UNION ALL
  SELECT sessionid, user_id,
    CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END, 'device'
  FROM u
  UNION ALL
  SELECT sessionid, user_id,
    CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003'
      WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END, 'device'
  FROM u
  UNION ALL
  SELECT sessionid, user_id,
    CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END,
    'device'
  FROM u
  UNION ALL
  SELECT sessionid, user_id, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR), 'channel' FROM u
  UNION ALL
  SELECT sessionid, user_id, 'K' || piece, 'keyword' FROM (
    SELECT sessionid, user_id, unnest(string_split(keywords, '|')) AS piece FROM u WHERE keywords IS NOT NULL) p
  WHERE length(piece) BETWEEN 3 AND 8
    AND NOT EXISTS (SELECT 1 FROM stopword_lines s WHERE s.line = p.piece)
  UNION ALL
  SELECT sessionid, user_id, 'ZP' || provincename, 'location' FROM u WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL
  SELECT sessionid, user_id, 'ZC' || cityname, 'location' FROM u WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
),
weights AS (
  SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM all_tags GROUP BY user_id, tag
),
profiles AS (
  SELECT user_id, '2026-03-14' AS day,
    string_agg('(' || tag || ',' || CAST(weight AS VARCHAR) || ')', ',' ORDER BY tag) AS tags_text
  FROM weights GROUP BY user_id
)
SELECT user_id, day, tags_text FROM profiles
