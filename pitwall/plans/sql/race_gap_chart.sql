, timed AS (
  SELECT a.race_id, a.driver_id, a.lap,
         (SELECT CASE WHEN count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END
          FROM p_lap_times b
          WHERE b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.lap BETWEEN 1 AND a.lap
         ) AS elapsed_ms
  FROM p_lap_times a WHERE a.lap >= 1)
SELECT race_id, driver_id, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader_gap_ms,
       elapsed_ms - lag(elapsed_ms) OVER (PARTITION BY race_id, lap
                                          ORDER BY elapsed_ms NULLS LAST, driver_id) AS ahead_gap_ms
FROM timed
