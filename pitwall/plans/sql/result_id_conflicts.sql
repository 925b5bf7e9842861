, cars AS (
  SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                               ORDER BY resultId, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST, laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS copy
  FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL),
holders AS (
  SELECT *, min(driverId) OVER (PARTITION BY file_date, resultId, raceId) AS holder FROM cars WHERE copy = 1)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points,
       laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM holders WHERE driverId > holder
