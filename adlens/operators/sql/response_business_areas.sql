-- Ordered business-area names of each document.
WITH valid AS (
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
)
SELECT doc_id, areas FROM areas
