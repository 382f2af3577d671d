-- Countries repeated in the platform table, with their usage lines.
SELECT p.Country AS country, p.platform_rows,
       (SELECT count(*) FROM cloud_usage u WHERE u.api_country = p.Country) AS usage_rows
FROM (SELECT Country, count(*) AS platform_rows FROM cloud_platforms GROUP BY Country HAVING count(*) > 1) p
