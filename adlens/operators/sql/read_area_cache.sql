-- Cached cells with their non-blank area names.
WITH cache AS (
  SELECT geohash, areas FROM (
    SELECT geohash, list_filter(string_split(areas_text, ','), lambda x: coalesce(regexp_matches(x, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)) AS areas
    FROM area_cache)
  WHERE len(areas) > 0
)
SELECT geohash, areas FROM cache
