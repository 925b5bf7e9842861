SELECT team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS team_rank
FROM p_scored GROUP BY team_name HAVING count(*) >= 100
