SELECT nationality, count(*) AS drivers, count(*) > 100 AS over_100
FROM p_drivers GROUP BY nationality
