-- Per numeric column, kept lines whose field is not a valid number.
WITH kept AS (
  SELECT string_split(line, ',') AS f FROM raw_ad_lines WHERE len(string_split(line, ',')) >= 85
)
SELECT 'advertisersid' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[2], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'adorderid' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[3], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'adcreativeid' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[4], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'adplatformproviderid' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[5], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'putinmodeltype' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[8], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'requestmode' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[9], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'adprice' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[10], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'adppprice' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[11], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'client' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[18], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'pw' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[21], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[21] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'ph' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[22], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[22] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'ispid' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[27], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[27] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'networkmannerid' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[29], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[29] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'iseffective' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[31], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[31] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'isbilling' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[32], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[32] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'adspacetype' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[33], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[33] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'devicetype' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[35], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[35] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'processnode' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[36], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[36] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'apptype' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[37], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[37] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'paymode' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[39], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[39] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'isbid' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[40], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[40] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'bidprice' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[41], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'winprice' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[42], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'iswin' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[43], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[43] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'rate' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[45], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'cnywinprice' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[46], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'isqualityapp' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[58], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[58] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'bidfloor' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[59], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'aw' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[60], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[60] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'ah' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[61], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[61] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'iptype' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[74], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[74] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'initbidprice' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[75], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'adpayment' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[76], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'agentrate' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[77], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'lomarkrate' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[78], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'adxrate' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(f[79], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$'), false)) AS BIGINT) AS bad_fields FROM kept
UNION ALL
SELECT 'mediatype' AS column_name, CAST(count(*) FILTER (WHERE NOT (coalesce(regexp_matches(f[85], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[85] AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_fields FROM kept
