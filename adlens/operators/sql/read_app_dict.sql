-- One app name per app id: the greatest name listed for the id.
WITH dict AS (
  SELECT f[5] AS appid, max(f[2]) AS dict_appname
  FROM (SELECT string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS f
        FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
)
SELECT appid, dict_appname FROM dict
