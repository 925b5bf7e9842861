, career AS (
  SELECT r.driver_id, count(DISTINCT r.race_id) AS starts,
         count(*) FILTER (WHERE r.position = 1) AS wins,
         count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
         count(*) FILTER (WHERE r.position IS NULL) AS not_classified,
         CAST(sum(r.points) AS DOUBLE) AS points,
         min(ra.race_year) AS first_year, max(ra.race_year) AS last_year
  FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id GROUP BY r.driver_id),
poles AS (SELECT driver_id, count(DISTINCT race_id) AS poles FROM p_qualifying
          WHERE position = 1 GROUP BY driver_id)
SELECT c.driver_id, d.name AS driver_name, c.starts, c.wins, c.podiums,
       coalesce(p.poles, 0) AS poles, c.not_classified, c.points, c.first_year, c.last_year
FROM career c LEFT JOIN poles p ON p.driver_id = c.driver_id
LEFT JOIN p_drivers d ON d.driver_id = c.driver_id
