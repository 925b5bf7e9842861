, seen AS (
  SELECT driverId AS driver_id, dob, name.forename AS forename, name.surname AS surname,
         file_date,
         min(file_date) OVER (PARTITION BY driverId) AS first_date,
         max(file_date) OVER (PARTITION BY driverId) AS last_date
  FROM drivers)
SELECT driver_id, dob, forename, surname, CAST(first_date AS DATE) AS created_date,
       CASE WHEN last_date > first_date THEN CAST(last_date AS DATE) END AS updated_date
FROM seen WHERE file_date = last_date
