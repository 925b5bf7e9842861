, mx AS (SELECT race_id, driver_id, max(lap) AS max_lap FROM p_lap_times
         GROUP BY race_id, driver_id),
ends AS (
  SELECT DISTINCT p.race_id, p.driver_id, p.lap AS last_lap
  FROM p_pit_stops p JOIN mx ON p.race_id = mx.race_id AND p.driver_id = mx.driver_id
  WHERE p.lap < mx.max_lap
  UNION ALL SELECT race_id, driver_id, max_lap FROM mx)
SELECT race_id, driver_id,
       CAST(row_number() OVER (PARTITION BY race_id, driver_id ORDER BY last_lap) AS INTEGER)
         AS stint,
       coalesce(lag(last_lap) OVER (PARTITION BY race_id, driver_id ORDER BY last_lap) + 1, 1)
         AS first_lap,
       last_lap,
       last_lap - coalesce(lag(last_lap) OVER (PARTITION BY race_id, driver_id
                                               ORDER BY last_lap) + 1, 1) + 1 AS laps
FROM ends
