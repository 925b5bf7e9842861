SELECT period, driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points
FROM (SELECT 'all' AS period, * FROM p_scored
      UNION ALL SELECT '2001-2010', * FROM p_scored WHERE race_year BETWEEN 2001 AND 2010
      UNION ALL SELECT '2011-2020', * FROM p_scored WHERE race_year BETWEEN 2011 AND 2020)
GROUP BY period, driver_name HAVING count(*) >= 50
