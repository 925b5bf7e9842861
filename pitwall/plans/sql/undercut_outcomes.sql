, laps AS (
  SELECT a.race_id, a.driver_id, a.lap, a.position,
         (SELECT CASE WHEN count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END
          FROM p_lap_times b
          WHERE b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.lap BETWEEN 1 AND a.lap
         ) AS elapsed_ms
  FROM p_lap_times a),
undercuts AS (
  SELECT s.race_id, s.driver_id, x.driver_id AS rival_id, s.lap,
         (SELECT min(lap) FROM p_pit_stops o
          WHERE o.race_id = s.race_id AND o.driver_id = x.driver_id AND o.lap >= s.lap) AS rival_lap,
         m.elapsed_ms - x.elapsed_ms AS gap_before_ms
  FROM (SELECT DISTINCT race_id, driver_id, lap FROM p_pit_stops) s
  JOIN laps m ON m.race_id = s.race_id AND m.driver_id = s.driver_id AND m.lap = s.lap - 1
  JOIN laps x ON x.race_id = s.race_id AND x.lap = s.lap - 1 AND x.position = m.position - 1)
SELECT u.race_id, u.driver_id, u.rival_id, u.lap, u.rival_lap, u.gap_before_ms,
       m.elapsed_ms - x.elapsed_ms AS gap_after_ms, m.position < x.position AS gained
FROM undercuts u
LEFT JOIN laps m ON m.race_id = u.race_id AND m.driver_id = u.driver_id AND m.lap = u.rival_lap + 1
LEFT JOIN laps x ON x.race_id = u.race_id AND x.driver_id = u.rival_id AND x.lap = u.rival_lap + 1
WHERE u.rival_lap BETWEEN u.lap + 1 AND u.lap + 5
