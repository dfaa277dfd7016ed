-- Stored profile text split into (tag, weight) items.
WITH items AS (
  SELECT user_id, day,
    unnest(string_split(replace(tags_text, '),(', ')' || chr(1) || '('), chr(1))) AS item
  FROM profile_history
)
SELECT user_id, day,
  regexp_extract(item, '(?s)^\((.*),([0-9]+)\)$', 1) AS tag,
  TRY_CAST(regexp_extract(item, '(?s)^\((.*),([0-9]+)\)$', 2) AS BIGINT) AS weight
FROM items
WHERE regexp_matches(item, '(?s)^\((.*),([0-9]+)\)$')
  AND TRY_CAST(regexp_extract(item, '(?s)^\((.*),([0-9]+)\)$', 2) AS BIGINT) IS NOT NULL
