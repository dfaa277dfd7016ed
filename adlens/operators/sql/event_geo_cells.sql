-- In-box events with their precision-6 geohash.
WITH located AS (
  SELECT sessionid, (CASE WHEN coalesce(regexp_matches("long", '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace("long", '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS lon_deg, (CASE WHEN coalesce(regexp_matches(lat, '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false) THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+', ''), '[fFdD]?[\x00-\x20]*$', '') AS DOUBLE), 0.0) ELSE 0.0 END) AS lat_deg
  FROM ad_log
),
inbox AS (
  SELECT sessionid, lon_deg, lat_deg, least(greatest(CASE WHEN lon_deg < -180.0 + CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) * 0.010986328125 THEN CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) - 1 WHEN lon_deg >= -180.0 + (CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) + 1) * 0.010986328125 THEN CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) + 1 ELSE CAST(least(greatest(floor((lon_deg - (-180.0)) / 360.0 * 32768.0), 0), 32767) AS BIGINT) END, 0), 32767) AS gx, least(greatest(CASE WHEN lat_deg < -90.0 + CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) * 0.0054931640625 THEN CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) - 1 WHEN lat_deg >= -90.0 + (CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) + 1) * 0.0054931640625 THEN CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) + 1 ELSE CAST(least(greatest(floor((lat_deg - (-90.0)) / 180.0 * 32768.0), 0), 32767) AS BIGINT) END, 0), 32767) AS gy
  FROM located
  WHERE lon_deg BETWEEN 73 AND 136 AND lat_deg BETWEEN 3 AND 54
),
cells AS (
  SELECT sessionid, lon_deg, lat_deg,
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 14) & 1) << 4) | ((((gy) >> 14) & 1) << 3) | ((((gx) >> 13) & 1) << 2) | ((((gy) >> 13) & 1) << 1) | ((((gx) >> 12) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 12) & 1) << 4) | ((((gx) >> 11) & 1) << 3) | ((((gy) >> 11) & 1) << 2) | ((((gx) >> 10) & 1) << 1) | ((((gy) >> 10) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 9) & 1) << 4) | ((((gy) >> 9) & 1) << 3) | ((((gx) >> 8) & 1) << 2) | ((((gy) >> 8) & 1) << 1) | ((((gx) >> 7) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 7) & 1) << 4) | ((((gx) >> 6) & 1) << 3) | ((((gy) >> 6) & 1) << 2) | ((((gx) >> 5) & 1) << 1) | ((((gy) >> 5) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gx) >> 4) & 1) << 4) | ((((gy) >> 4) & 1) << 3) | ((((gx) >> 3) & 1) << 2) | ((((gy) >> 3) & 1) << 1) | ((((gx) >> 2) & 1) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((gy) >> 2) & 1) << 4) | ((((gx) >> 1) & 1) << 3) | ((((gy) >> 1) & 1) << 2) | ((((gx) >> 0) & 1) << 1) | ((((gy) >> 0) & 1) << 0)) AS INTEGER) + 1, 1) AS geohash
  FROM inbox
)
SELECT sessionid, lon_deg, lat_deg, geohash FROM cells
