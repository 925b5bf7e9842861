, pts AS (
  SELECT ra.race_year, r.constructor_id, sum(r.points) AS points
  FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
  GROUP BY ra.race_year, r.constructor_id)
SELECT y.race_year, k.constructors_id, CAST(coalesce(p.points, 0) AS DOUBLE) AS points
FROM (SELECT DISTINCT race_year FROM p_races) y CROSS JOIN p_constructors k
LEFT JOIN pts p ON p.race_year IS NOT DISTINCT FROM y.race_year AND p.constructor_id = k.constructors_id
