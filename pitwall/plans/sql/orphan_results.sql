, j AS (
  SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id,
         ra.race_id IS NULL AS no_race, c.circuit_id IS NULL AS no_circuit,
         d.driver_id IS NULL AS no_driver, k.constructors_id IS NULL AS no_team
  FROM p_results r
  LEFT JOIN p_races ra ON ra.race_id = r.race_id
  LEFT JOIN p_circuits c ON c.circuit_id = ra.circuit_id
  LEFT JOIN p_drivers d ON d.driver_id = r.driver_id
  LEFT JOIN p_constructors k ON k.constructors_id = r.constructor_id)
SELECT result_id, race_id, driver_id, constructor_id,
       concat_ws(',', CASE WHEN no_race THEN 'race' END, CASE WHEN no_circuit THEN 'circuit' END,
                 CASE WHEN no_driver THEN 'driver' END, CASE WHEN no_team THEN 'constructor' END)
         AS missing
FROM j WHERE no_race OR no_circuit OR no_driver OR no_team
