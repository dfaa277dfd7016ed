-- Events per province and city, keys exactly as stored.
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS ct
FROM ad_log
GROUP BY provincename, cityname
