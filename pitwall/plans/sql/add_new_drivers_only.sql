, first_load AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM drivers WHERE file_date = (SELECT min(file_date) FROM drivers)),
latest AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers))
SELECT * FROM first_load
UNION ALL
SELECT * FROM latest WHERE driver_id NOT IN (SELECT driver_id FROM first_load)
