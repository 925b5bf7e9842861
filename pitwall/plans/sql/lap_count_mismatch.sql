, timed AS (
  SELECT race_id, driver_id, count(DISTINCT lap) AS timed_laps, max(lap) AS max_lap
  FROM p_lap_times GROUP BY race_id, driver_id),
res AS (
  SELECT race_id, driver_id, max(laps) AS result_laps FROM p_results
  WHERE laps IS NOT NULL AND race_id IN (SELECT race_id FROM p_lap_times)
  GROUP BY race_id, driver_id)
SELECT r.race_id, r.driver_id, r.result_laps, coalesce(t.timed_laps, 0) AS timed_laps, t.max_lap
FROM res r LEFT JOIN timed t ON r.race_id = t.race_id AND r.driver_id = t.driver_id
WHERE coalesce(t.timed_laps, 0) <> r.result_laps OR t.max_lap <> coalesce(t.timed_laps, 0)
