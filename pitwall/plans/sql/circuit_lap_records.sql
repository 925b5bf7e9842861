, laps AS (
  SELECT l.race_id, r.circuit_id, r.race_year, l.driver_id, l.lap, l.milliseconds
  FROM p_lap_times l JOIN p_races r ON l.race_id = r.race_id
  WHERE l.milliseconds IS NOT NULL)
SELECT circuit_id, race_id, race_year, driver_id, lap, milliseconds FROM (
  SELECT *, min(milliseconds) OVER (PARTITION BY circuit_id) AS best FROM laps)
WHERE milliseconds = best
