-- One row per point-of-interest object of each usable document.
WITH valid AS (
  SELECT doc_id, lon_deg, lat_deg, body FROM geo_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    -- DuckDB accepts trailing commas; strict JSON does not.
    AND NOT regexp_matches(body, ',\s*[\]}]')
    AND coalesce(TRY_CAST(json_extract_string(body, '$.status') AS INTEGER), 0) <> 0
    AND coalesce(json_type(body, '$.regeocode') = 'OBJECT', false)
),
pois AS (
  SELECT doc_id, unnest(items) AS poi, unnest(range(len(items))) AS pos
  FROM (SELECT doc_id, json_extract(body, '$.regeocode.pois[*]') AS items FROM valid
        WHERE coalesce(json_type(body, '$.regeocode.pois') = 'ARRAY', false))
),
flat AS (
  SELECT doc_id, CAST(pos AS INTEGER) AS pos,
    CASE json_type(poi, '$.businessarea')
      WHEN 'VARCHAR' THEN json_extract_string(poi, '$.businessarea')
      WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(poi, '$.businessarea') AS VARCHAR) END AS businessarea,
    CASE WHEN json_type(poi, '$.type') = 'VARCHAR' THEN json_extract_string(poi, '$.type') END AS type
  FROM pois
  WHERE json_type(poi) = 'OBJECT'
)
SELECT doc_id, pos, businessarea, type FROM flat
