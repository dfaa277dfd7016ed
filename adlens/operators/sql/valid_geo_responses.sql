-- Usable geocoder documents.
WITH valid AS (
  SELECT doc_id, lon_deg, lat_deg, body FROM geo_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    -- DuckDB accepts trailing commas; strict JSON does not.
    AND NOT regexp_matches(body, ',\s*[\]}]')
    AND coalesce(TRY_CAST(json_extract_string(body, '$.status') AS INTEGER), 0) <> 0
    AND coalesce(json_type(body, '$.regeocode') = 'OBJECT', false)
)
SELECT doc_id, lon_deg, lat_deg, body FROM valid
