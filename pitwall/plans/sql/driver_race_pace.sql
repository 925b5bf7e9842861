SELECT race_id, driver_id, count(*) AS timed_laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, CAST(median(milliseconds) AS DOUBLE) AS median_ms
FROM p_lap_times WHERE milliseconds IS NOT NULL GROUP BY race_id, driver_id
