, laps AS (
  SELECT race_id, driver_id, lap, position,
         lag(position) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS prev
  FROM p_lap_times WHERE position IS NOT NULL)
SELECT race_id, driver_id, count(*) AS laps_counted,
       arg_min(position, lap) AS start_position, arg_max(position, lap) AS final_position,
       arg_min(position, lap) - arg_max(position, lap) AS places_gained,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> position) AS position_changes
FROM laps GROUP BY race_id, driver_id
