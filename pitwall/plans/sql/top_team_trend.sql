, leaders AS (
  SELECT team_name FROM (
    SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rk
    FROM p_scored GROUP BY team_name HAVING count(*) >= 100)
  WHERE rk <= 5)
SELECT race_year, team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points
FROM p_scored WHERE team_name IN (SELECT team_name FROM leaders)
GROUP BY race_year, team_name
