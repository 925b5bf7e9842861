, calendar AS (
  SELECT DISTINCT race_year, round, race_id, circuit_id FROM p_races
  WHERE race_year IS NOT NULL AND round IS NOT NULL),
cars AS (
  SELECT c.*, r.driver_id, r.constructor_id, r.grid, r.position, CAST(r.points AS DOUBLE) AS points
  FROM (SELECT * FROM p_results
        QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1) r
  JOIN calendar c ON c.race_id = r.race_id),
teams AS (
  SELECT race_id, constructor_id,
         avg(sum(points)) OVER (PARTITION BY constructor_id ORDER BY race_year, round, race_id
                                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS team_recent_points
  FROM cars WHERE constructor_id IS NOT NULL GROUP BY race_year, round, race_id, constructor_id),
known AS (
  SELECT *, count(*) OVER earlier AS starts,
         avg(points) OVER (PARTITION BY driver_id ORDER BY race_year, round, race_id
                           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent_points,
         count(position) OVER earlier / nullif(count(*) OVER earlier, 0) AS classified_share,
         min(position) OVER (PARTITION BY driver_id, circuit_id ORDER BY race_year, round, race_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS circuit_best
  FROM cars WINDOW earlier AS (PARTITION BY driver_id ORDER BY race_year, round, race_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT k.race_id, k.driver_id, k.grid, k.starts, k.recent_points, k.classified_share,
       t.team_recent_points, CASE WHEN k.circuit_id IS NOT NULL THEN k.circuit_best END AS circuit_best
FROM known k LEFT JOIN teams t ON t.race_id = k.race_id AND t.constructor_id = k.constructor_id
