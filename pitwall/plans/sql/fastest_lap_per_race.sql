SELECT race_id, driver_id, lap, milliseconds, time FROM (
  SELECT *, min(milliseconds) OVER (PARTITION BY race_id) AS best
  FROM p_lap_times WHERE milliseconds IS NOT NULL)
WHERE milliseconds = best
