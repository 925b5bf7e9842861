, laps AS (SELECT * FROM p_lap_times WHERE milliseconds IS NOT NULL),
race AS (SELECT race_id, CAST(median(milliseconds) AS DOUBLE) AS race_median_ms
         FROM laps GROUP BY race_id),
per_lap AS (SELECT race_id, lap, count(*) AS drivers,
                   CAST(median(milliseconds) AS DOUBLE) AS lap_median_ms
            FROM laps GROUP BY race_id, lap)
SELECT p.race_id, p.lap, p.drivers, p.lap_median_ms, r.race_median_ms
FROM per_lap p JOIN race r ON p.race_id = r.race_id
WHERE p.lap_median_ms > 1.2 * r.race_median_ms
