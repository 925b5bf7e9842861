-- Rows of each fact table after the first delivery and after all; races whose rows differ.
, then_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position,
         positionText AS position_text, positionOrder AS position_order, points, laps,
         time, milliseconds, fastestLap AS fastest_lap, rank,
         fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, file_date
  FROM delivery_results WHERE file_date <= '2023-12-31'
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
),
then_lap_times AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM lap_times WHERE file_date <= '2023-12-31'
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap
                             ORDER BY file_date DESC, position NULLS FIRST,
                                      time NULLS FIRST, milliseconds NULLS FIRST) = 1
),
then_pit_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM pit_stops WHERE file_date <= '2023-12-31'
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop
                             ORDER BY file_date DESC, lap NULLS FIRST, time NULLS FIRST,
                                      duration NULLS FIRST, milliseconds NULLS FIRST) = 1
),
then_qualifying AS (
  SELECT qualifyId AS qualifying_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM qualifying WHERE file_date <= '2023-12-31'
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId
                             ORDER BY file_date DESC, driverId NULLS FIRST,
                                      constructorId NULLS FIRST, number NULLS FIRST,
                                      position NULLS FIRST, q1 NULLS FIRST,
                                      q2 NULLS FIRST, q3 NULLS FIRST) = 1
),
states AS (
  SELECT 'results' AS table_name, race_id, to_json(x) AS content, 1 AS before, 0 AS after
  FROM (SELECT * EXCLUDE (file_date) FROM then_results) AS x
  UNION ALL
  SELECT 'results' AS table_name, race_id, to_json(x) AS content, 0 AS before, 1 AS after
  FROM (SELECT * EXCLUDE (file_date) FROM p_results) AS x
  UNION ALL
  SELECT 'qualifying' AS table_name, race_id, to_json(x) AS content, 1 AS before, 0 AS after
  FROM (SELECT * EXCLUDE (file_date) FROM then_qualifying) AS x
  UNION ALL
  SELECT 'qualifying' AS table_name, race_id, to_json(x) AS content, 0 AS before, 1 AS after
  FROM (SELECT * EXCLUDE (file_date) FROM p_qualifying) AS x
  UNION ALL
  SELECT 'pit_stops' AS table_name, race_id, to_json(x) AS content, 1 AS before, 0 AS after
  FROM (SELECT * EXCLUDE (file_date) FROM then_pit_stops) AS x
  UNION ALL
  SELECT 'pit_stops' AS table_name, race_id, to_json(x) AS content, 0 AS before, 1 AS after
  FROM (SELECT * EXCLUDE (file_date) FROM p_pit_stops) AS x
  UNION ALL
  SELECT 'lap_times' AS table_name, race_id, to_json(x) AS content, 1 AS before, 0 AS after
  FROM (SELECT * EXCLUDE (file_date) FROM then_lap_times) AS x
  UNION ALL
  SELECT 'lap_times' AS table_name, race_id, to_json(x) AS content, 0 AS before, 1 AS after
  FROM (SELECT * EXCLUDE (file_date) FROM p_lap_times) AS x
),
row_counts AS (
  SELECT table_name, race_id, content, sum(before) AS before, sum(after) AS after FROM states GROUP BY ALL)
SELECT table_name, race_id, CAST(sum(before) AS BIGINT) AS rows_then, CAST(sum(after) AS BIGINT) AS rows_now
FROM row_counts GROUP BY ALL HAVING bool_or(before <> after)
