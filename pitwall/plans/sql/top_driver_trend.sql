, leaders AS (
  SELECT driver_name FROM (
    SELECT driver_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rk
    FROM p_scored GROUP BY driver_name HAVING count(*) >= 50)
  WHERE rk <= 10)
SELECT race_year, driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points
FROM p_scored WHERE driver_name IN (SELECT driver_name FROM leaders)
GROUP BY race_year, driver_name
