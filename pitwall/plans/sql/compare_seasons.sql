, a AS (SELECT * FROM p_driver_standings WHERE race_year = 2023),
b AS (SELECT * FROM p_driver_standings WHERE race_year = 2024)
SELECT CASE WHEN a.rank IS NOT NULL THEN a.driver_name ELSE b.driver_name END AS driver_name,
       CASE WHEN a.rank IS NOT NULL THEN a.driver_nationality ELSE b.driver_nationality END
         AS driver_nationality,
       a.total_points AS points_a, a.rank AS rank_a, b.total_points AS points_b, b.rank AS rank_b
FROM a FULL OUTER JOIN b
  ON a.driver_name = b.driver_name AND a.driver_nationality = b.driver_nationality
