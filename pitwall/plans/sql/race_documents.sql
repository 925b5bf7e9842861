, cars AS (
  SELECT * FROM p_results
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1),
stops AS (
  SELECT race_id, driver_id, list(row(lap, duration) ORDER BY stop) AS stops
  FROM p_pit_stops GROUP BY race_id, driver_id),
classified AS (
  SELECT c.race_id,
         list(row(c.driver_id, d.name, k.name, c.position, c.points, coalesce(s.stops, []))
              ORDER BY c.position_order NULLS LAST, c.driver_id) AS classification
  FROM cars c LEFT JOIN p_drivers d ON d.driver_id = c.driver_id
  LEFT JOIN p_constructors k ON k.constructors_id = c.constructor_id
  LEFT JOIN stops s ON s.race_id = c.race_id AND s.driver_id = c.driver_id
  GROUP BY c.race_id)
SELECT r.race_id, r.race_year, r.round, r.name AS race_name, c.name AS circuit_name,
       coalesce(x.classification, []) AS classification
FROM p_races r LEFT JOIN p_circuits c ON c.circuit_id = r.circuit_id
LEFT JOIN classified x ON x.race_id = r.race_id
