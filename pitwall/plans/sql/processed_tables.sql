-- Final state of the processed and presentation tables after every delivery,
-- derived directly from the raw delivery tables (no replay):
--   dimensions: the latest delivery's snapshot;
--   facts: per merge key, the row of the latest delivery holding it, after the
--          within-delivery clean-up; a key repeated inside one delivery keeps
--          its least row (columns in order, NULL first).
WITH
-- One delivery's results as the load keeps them: NULL ids rejected; per race
-- and driver the lowest resultId (ties: least remaining columns, NULL first);
-- then per (resultId, raceId) the lowest driverId.
delivery_results AS (
  SELECT * EXCLUDE (rn_key2) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, resultId, raceId
                                 ORDER BY driverId, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST, laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn_key2
    FROM (
      SELECT * EXCLUDE (rn_dup) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                     ORDER BY resultId, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST, laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn_dup
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL
      ) WHERE rn_dup = 1
    )
  ) WHERE rn_key2 = 1
),
p_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position,
         positionText AS position_text, positionOrder AS position_order, points, laps,
         time, milliseconds, fastestLap AS fastest_lap, rank,
         fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, file_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn_key
    FROM delivery_results
  ) WHERE rn_key = 1
),
p_lap_times AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                                     ORDER BY file_date DESC, position NULLS FIRST,
                                              time NULLS FIRST, milliseconds NULLS FIRST) AS rn
        FROM lap_times)
  WHERE rn = 1
),
p_pit_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
         file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop
                                     ORDER BY file_date DESC, lap NULLS FIRST, time NULLS FIRST,
                                              duration NULLS FIRST, milliseconds NULLS FIRST) AS rn
        FROM pit_stops)
  WHERE rn = 1
),
p_qualifying AS (
  SELECT qualifyId AS qualifying_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId
                                     ORDER BY file_date DESC, driverId NULLS FIRST,
                                              constructorId NULLS FIRST, number NULLS FIRST,
                                              position NULLS FIRST, q1 NULLS FIRST,
                                              q2 NULLS FIRST, q3 NULLS FIRST) AS rn
        FROM qualifying)
  WHERE rn = 1
),
p_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time,
         file_date
  FROM races WHERE file_date = (SELECT max(file_date) FROM races)
),
p_circuits AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude, file_date
  FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
),
p_constructors AS (
  SELECT constructorId AS constructors_id, constructorRef AS constructor_ref, name, nationality,
         file_date
  FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
),
p_drivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
),
joined_results AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position,
         r.file_date
  FROM delivery_results r
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
  JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors k ON k.constructorId = r.constructorId AND k.file_date = r.file_date
),
p_race_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_name
                                 ORDER BY file_date DESC) AS rn
    FROM joined_results)
  WHERE driver_name IS NULL OR rn = 1
),
p_driver_standings AS (
  SELECT race_year, driver_name, driver_nationality,
         CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins,
         CAST(rank() OVER (PARTITION BY race_year
                           ORDER BY sum(points) DESC NULLS LAST,
                                    count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
  FROM p_race_results GROUP BY race_year, driver_name, driver_nationality
),
p_constructor_standings AS (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS team_total_points,
         count(*) FILTER (WHERE position = 1) AS team_total_wins,
         CAST(rank() OVER (PARTITION BY race_year
                           ORDER BY sum(points) DESC NULLS LAST,
                                    count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
  FROM p_race_results GROUP BY race_year, team
),
scored_batches AS (
  SELECT ra.year AS race_year, k.name AS team_name, r.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, r.raceId AS race_id,
         r.position, CAST(trunc(r.points) AS INTEGER) AS points,
         11 - r.position AS calculated_points, r.file_date
  FROM delivery_results r
  JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors k ON k.constructorId = r.constructorId AND k.file_date = r.file_date
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  WHERE r.position <= 10
),
p_scored AS (
  -- A merge keeps the first insert's descriptive columns and the latest scores.
  SELECT first.race_year, first.team_name, first.driver_id, first.driver_name, first.race_id,
         last.position, last.points, last.calculated_points
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id
                                                    ORDER BY file_date) AS rn
                       FROM scored_batches) WHERE rn = 1) AS first
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id
                                                    ORDER BY file_date DESC) AS rn
                       FROM scored_batches) WHERE rn = 1) AS last
    ON first.driver_id = last.driver_id AND first.race_id = last.race_id
)
