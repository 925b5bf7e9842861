SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       count(DISTINCT race_id) AS number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST)
            AS INTEGER) AS rank
FROM p_race_results GROUP BY race_year, driver_name
