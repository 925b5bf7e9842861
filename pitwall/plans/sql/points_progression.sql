, per_race AS (
  SELECT ra.race_year, ra.round, r.race_id, r.driver_id,
         CAST(sum(r.points) AS DOUBLE) AS race_points
  FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
  WHERE r.driver_id IS NOT NULL
  GROUP BY ra.race_year, ra.round, r.race_id, r.driver_id)
SELECT race_year, round, race_id, driver_id, race_points,
       sum(race_points) OVER (PARTITION BY race_year, driver_id
                              ORDER BY round NULLS FIRST, race_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_points
FROM per_race
